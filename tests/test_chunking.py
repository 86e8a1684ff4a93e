import pytest
from pyspark.sql import functions as F

from ticketsmith.functions.text import split_sentences, tokenize
from ticketsmith.operators import documents as D
from ticketsmith.plans import retrieval as R


def _chunks(spark, text, max_chars, overlap):
    df = spark.createDataFrame([("T-1", text)], "ticket_id string, document_text string")
    rows = D.chunk_text(df, max_chars, overlap).orderBy("chunk_idx").collect()
    return [r.text for r in rows]


def test_chunk_cases(spark):
    assert _chunks(spark, "Aaaa. Bbbb. Cccc.", 10, 1) == ["Aaaa. Bbbb.", "Bbbb. Cccc."]
    assert _chunks(spark, "Aaaa. Bbbb. Cccc.", 10, 0) == ["Aaaa. Bbbb.", "Cccc."]
    assert _chunks(spark, "Aaaaaaaaaaaa. Bb. Cc.", 10, 1) == ["Aaaaaaaaaaaa.", "Aaaaaaaaaaaa. Bb.", "Bb. Cc."]
    assert _chunks(spark, "Aaaa. Bbbb. Cccc. Dddd.", 5, 2) == [
        "Aaaa.", "Aaaa. Bbbb.", "Aaaa. Bbbb. Cccc.", "Bbbb. Cccc. Dddd."]
    assert _chunks(spark, "See v1.2 now!Ok? Dr. Who\nleft.", 5, 0) == ["See v1.2 now!Ok?", "Dr.", "Who\nleft."]
    assert _chunks(spark, "  ", 10, 1) == []
    assert _chunks(spark, None, 10, 1) == []


def test_sentences_and_tokens_unicode(spark):
    text = "Un.　Deux! Trois?\x1cQuatre\nCinq. Six"
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(split_sentences("t").alias("s"), tokenize("t").alias("k")).first()
    assert got.s == ["Un.", "Deux!", "Trois?", "Quatre\nCinq.", "Six"]
    assert got.k == ["un.", "deux!", "trois?", "quatre", "cinq.", "six"]
    assert df.select(tokenize(F.lit(None).cast("string")).alias("k")).first().k == []


def _check_rules(sentences, texts, max_chars, overlap):
    """Texts cover the sentences in order, share ``overlap`` of them, and end only where the limit forces it."""
    at = end = 0
    for number, text in enumerate(texts):
        at = max(end - overlap, 0) if number else 0
        here = at
        while text:
            assert text.startswith(sentences[here])
            text = text[len(sentences[here]):].removeprefix(" ")
            here += 1
        assert here > end
        held = sum(map(len, sentences[at:here]))
        assert here == len(sentences) or held + len(sentences[here]) > max_chars
        assert held <= max_chars or here == max(end, at) + 1
        end = here
    assert end == len(sentences)


@pytest.mark.parametrize("max_chars, overlap", [(300, 1), (120, 0)])
def test_chunks_of_given_documents_keep_the_rules(spark, small_tables, max_chars, overlap):
    gold = R.gold_document(spark, small_tables).where("ticket_id is not null").dropDuplicates(["ticket_id"])
    sentences = {r.ticket_id: r.s for r in gold.select("ticket_id", split_sentences("document_text").alias("s")).collect()}
    chunks = {}
    for r in D.chunk_text(gold, max_chars, overlap).orderBy("ticket_id", "chunk_idx").collect():
        assert r.chunk_idx == len(chunks.setdefault(r.ticket_id, []))
        chunks[r.ticket_id].append(r.text)
    assert len(chunks) > 50
    for ticket_id, own in sentences.items():
        _check_rules(own, chunks.get(ticket_id, []), max_chars, overlap)
