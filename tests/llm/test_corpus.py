"""Corpus operators against plain versions, exact round trips and held-out texts.

All texts, numbers and credentials here are made up for the tests.
"""

import gzip
import hashlib
import random
import re

import numpy as np
import pytest

from ticketsmith.llm import language, ngram_join, personal_data, quality_rules, toxicity, warc
from ticketsmith.llm.repeated_passages import GEAR_BYTES, gear_hashes, repeated_passages, text_cuts
from ticketsmith.session import new_work_dir

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ra") for b in ("dor", "fin", "gal", "tes", "von", "xu", "zil")]


def text_of(rnd, n, words=WORDS):
    return " ".join(rnd.choice(words) for _ in range(n))


def edited(rnd, text, n):
    words = text.split()
    for _ in range(n):
        words[rnd.randrange(len(words))] = rnd.choice(WORDS) + "x"
    return " ".join(words)


def plain_components(docs):
    """Every pair compared; the smallest id of each component, by row."""
    sets = []
    for _, text in docs:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(docs[i][0] for i in range(len(docs)) if group[i] == g) for g in set(group)}
    return sorted((docs[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(docs)))


def test_near_copies_match_plain_comparison(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n", "one two", "One two", "a b c d e", "x " * 300]
    for size in (6, 30, 45, 60, 200, 500):
        for _ in range(3):
            base = text_of(rnd, size)
            texts += [base, base] + [edited(rnd, base, rnd.randint(0, max(1, size // 25))) for _ in range(8)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(9, texts[9]), (9, "another text under a used id")]
    rnd.shuffle(docs)
    frame = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, component string")
    rows = ngram_join.join_similar(frame).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == plain_components(docs)
    assert ngram_join.join_similar(frame.limit(0)).count() == 0


def test_block_keys_stay_where_they_are(spark):
    rows = spark.range(40_000).selectExpr("id as row", "id % 90 as n_shingles", "array(id, -id) as blocks")
    sets = rows.where("row % 2 = 0").select("row")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "64k")
    try:
        found = ngram_join._postings(rows, sets)
        assert found.selectExpr("count(*)", "sum(row)", "max(n)").first() == (40_000, 2 * sum(range(0, 40_000, 2)), 88)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_tile_links_connect_what_is_linked():
    rnd = np.random.default_rng(1)
    base = rnd.permutation(5000)[:100].astype(np.uint64)
    rows = [np.unique(np.append(base[k:], rnd.integers(6000, 10**6, k).astype(np.uint64))) for k in rnd.integers(0, 30, 60)]
    shared = np.array([[len(np.intersect1d(a, b)) for b in rows] for a in rows])
    found = ngram_join._overlaps(rows)
    off = ~np.eye(len(rows), dtype=bool)
    assert (found[off] == shared[off]).all()


def test_archives_round_trip(spark):
    html = "<p>é made-up page</p>" * 20
    pages = [(5, "http://a.example/x y", html), (3, None, html), (7, "u", html), (1, "u", "short"), (2, "u", "short"),
             (4, "u", None), (6, "u", "WARC/1.1\r\n\r\n\x00" * 30), (8, "u", "z" * 3_000_000), (None, "u", html)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    work = new_work_dir(spark, "test-archives")
    warc.write_single_stream(warc.page_records(frame), f"{work}/streams")
    index = {r.page_id: r for r in warc.normalise(spark, f"{work}/streams", f"{work}/out").collect()}
    assert len(index) == len(pages)
    for page_id, _, text in pages:
        data, row = (text or "").encode(), index[page_id]
        revisit = text == html and page_id != 3
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        with open(f"{work.removeprefix('file:')}/out/archives/{row.archive}", "rb") as fh:
            fh.seek(row.offset)
            record = gzip.decompress(fh.read(row.length))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith((b"" if revisit else data) + b"\r\n\r\n")


def test_damaged_archive_fails():
    with pytest.raises(ValueError):
        list(warc.inflate(gzip.compress(b"x" * 100)[:-9]))
    with pytest.raises(ValueError):
        list(warc.split_records(iter([b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"])))


def test_text_counts():
    def repeated(words):
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)})

    rnd = random.Random(4)
    for text in [None, "", " \t", "a\na\n \na b\n\n", "#é& $", "w " * 9, *(text_of(rnd, 40, ["a", "b"]) for _ in range(30))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality_rules.count_text(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), repeated(words))


def test_quality_rules_separate_made_up_classes(spark):
    rnd = random.Random(6)
    good = [text_of(rnd, 60, [f"w{i}" for i in range(500)]) for _ in range(150)]
    docs = [(i, t if i % 3 else t.replace(" ", "## "), 0) for i, t in enumerate(good)] + [(900, None, 0), (901, "few words", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rules = quality_rules.fit_quality_rules(frame, labels)
    kept = {r.doc_id for r in quality_rules.judge_quality(frame, rules).where("kept").collect()}
    assert kept == {i for i in range(150) if i % 3}
    assert quality_rules.fit_quality_rules(frame, labels.limit(0)) == []


def test_base_spans_match_the_patterns():
    rnd = random.Random(8)
    parts = ["a.b@c-d.ef", "@", "1.2.3.4", "256.1.1.1", "4111 1111-1111 1111", "+1 (555) 010-9999", ".", "-", " ", "x", "7", "é", "+"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 9)))
        want = {("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)}
        want |= {("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(p) <= 255 for p in m[0].split("."))}
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want |= {("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))}
        want |= {("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15}
        assert set(personal_data.base_spans(text)) == want, text


def test_personal_data_is_masked(spark):
    docs = [(i, f"the token = \"{hashlib.md5(bytes([i])).hexdigest()}\" is here") for i in range(30)]
    docs += [(100, "write to jo@mail.example or 10.0.0.1"), (101, None), (102, "nothing to see")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = personal_data.find_personal_data(frame, personal_data.fit_span_model(frame), masked_col="text").collect()
    texts = {r.doc_id: r.text for r in found}
    assert texts[3] == 'the token = "[CREDENTIAL]" is here'
    assert (texts[100], texts[101], texts[102]) == ("write to [EMAIL] or [IP]", None, "nothing to see")


def test_long_credentials_are_masked(spark):
    # Made-up tokens of 128 to 4,000 characters.
    tokens = [hashlib.shake_256(bytes([i])).hexdigest(n // 2) for i, n in enumerate([128, 130, 200, 600, 4000] * 6)]
    frame = spark.createDataFrame([(i, f"bearer {t} is here") for i, t in enumerate(tokens)], "doc_id long, text string")
    found = personal_data.find_personal_data(frame, personal_data.fit_span_model(frame), masked_col="text")
    assert {r.text for r in found.collect()} == {"bearer [CREDENTIAL] is here"}


def test_repeats_are_found_wherever_they_stand(spark):
    rnd = random.Random(9)
    words = [f"{w}{i}" for w in WORDS for i in range(40)]
    passages = [text_of(rnd, 55, words) for _ in range(60)]
    docs = [(i, f"{text_of(rnd, 80 + i, words)} {p} {text_of(rnd, 30, words)}") for i, p in enumerate(passages * 2)]
    docs += [(500, text_of(rnd, 300, words)), (501, None), (502, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = repeated_passages(frame).collect()
    pairs = {(r.doc_id, r.original_id) for r in rows}
    assert pairs == {(i + 60, i) for i in range(60)} and len(rows) == 60
    for r in rows:
        found = docs[r.doc_id][1].encode()[r.start:r.end]
        assert passages[r.original_id].encode() in found and found in docs[r.original_id][1].encode()
    assert repeated_passages(frame.limit(0)).count() == 0


def test_every_passage_of_over_fifty_words_is_found(spark):
    rnd = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyz"
    passages = [text_of(rnd, 51, letters if i % 2 else WORDS) for i in range(400)] + ["é " * 51, "a b c " * 17]
    docs = [(i, f"{text_of(rnd, i % 70)}<{i}>{p}<{i}>{text_of(rnd, 9)}") for i, p in enumerate(passages * 2)]
    rows = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.original_id): docs[r.doc_id][1].encode()[r.start:r.end] for r in rows}
    for i, p in enumerate(passages):
        assert p.encode() in found[i + len(passages), i]


def test_cuts_follow_the_rolling_hash_and_survive_insertions():
    rnd = random.Random(3)
    data = text_of(rnd, 400).encode()
    rolled, gear = 0, gear_hashes.__globals__["_GEAR"]
    for i, byte in enumerate(data):
        rolled = (2 * rolled + int(gear[byte])) % 2**32
        if i >= GEAR_BYTES - 1:
            assert rolled == gear_hashes(np.frombuffer(data, np.uint8))[i - GEAR_BYTES + 1]
    inserted = b"some new words " + data[:1000] + b"inserted" + data[1000:]
    cuts, moved = set(text_cuts(data, 17).tolist()), set(text_cuts(inserted, 17).tolist())
    assert {c for c in cuts if 200 < c < 850} == {c - 15 for c in moved if 215 < c < 865}
    assert {c for c in cuts if c > 1200} == {c - 23 for c in moved if c > 1223}
    assert len({b - a for a, b in zip(sorted(cuts), sorted(cuts)[1:])}) > 5


def test_repeats_agree_with_a_comparison_of_all_windows(spark):
    """Every window of 51 words that stands earlier is covered, and all that is found stands earlier."""
    rnd = random.Random(21)
    words = [f"{w}{i}" for w in WORDS for i in range(40)]
    pool = [text_of(rnd, rnd.randrange(20, 150), words) for _ in range(25)]
    docs = [(i, "  ".join(rnd.choice(pool) if rnd.random() < 0.5 else text_of(rnd, 40, words) for _ in range(5)))
            for i in range(80)]
    docs += [(90, docs[3][1]), (90, docs[4][1]), (91, "漢字" + "".join(chr(0x4E00 + rnd.randrange(999)) for _ in range(120)))]
    docs += [(92, "x" + docs[-1][1]), (None, docs[5][1])]
    frame = spark.createDataFrame([(i, t, "z") for i, t in docs], "doc_id long, text string, start string")
    found = {}
    for r in repeated_passages(frame).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.end))
    assert found[92] == [(1, 1 + len(docs[-3][1].encode()))]
    earlier = b""
    for i, text in docs[:80]:
        data = text.encode()
        spans = [m.span() for m in re.finditer(rb"\S+", data)]
        windows = lambda n: [(spans[k][0], spans[k + n - 1][1]) for k in range(len(spans) - n + 1)]
        for a, b in windows(51):
            if data[a:b] in earlier:
                assert any(s <= a + 60 and b - 60 <= e for s, e in found[i])
        for s, e in found.get(i, []):
            # Neighbouring repeats are one passage, so its words are looked up in tens.
            known = [(a, b) for a, b in windows(10) if s <= a and b <= e and (data[a:b] in earlier or data.count(data[a:b]) > 1)]
            assert all(any(a <= c and d <= b for a, b in known) for c, d in spans if s <= c and d <= e)
        earlier += b"\n" + data


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit_languages(docs.where(~language.held_out()), per_language=100)
    found = language.detect_language(docs.where(language.held_out()), model)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.detect_language(odd, model).collect()} == {("und", 0.0)}


def test_toxic_texts_are_told_apart_even_misspelt():
    rnd = random.Random(10)
    toxic = np.arange(400) % 2
    texts = [text_of(rnd, 80) + (" grumblefart " if t else " ") + text_of(rnd, 80) for t in toxic]
    model = toxicity.train(texts, toxic.astype(float), steps=200)
    assert model.score(text_of(rnd, 900) + " grumblefarts " + text_of(rnd, 900)) >= toxicity.THRESHOLD
    assert model.score(text_of(rnd, 900)) < 0.5 and model.score(None) < 0.5


def test_numerals_are_not_letters():
    assert not any(map(language.has_letter, [None, "", "½ ²", "①", "12 _ ٣"])) and language.has_letter("½ é")
