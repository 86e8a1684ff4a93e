"""Make the package importable in Python workers.

Operators that run Python inside tasks (pandas UDFs, mapInArrow) reference
functions of this package by module name.  When the package is not installed
on the executors, it is zipped once per SparkContext into the shared folder
and added with ``addPyFile``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set = set()


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def _fingerprint(pkg: str) -> str:
    h = hashlib.sha1()
    for root, _, files in sorted(os.walk(pkg)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                path = os.path.join(root, name)
                h.update(path.encode())
                with open(path, "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()[:16]


def _zip_bytes(pkg: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        base = os.path.dirname(pkg)
        for dirpath, _, files in sorted(os.walk(pkg)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, base))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of every executor (once per context).

    The zip is written through the Hadoop file system into the shared folder,
    so it works on local, HDFS or object-store roots alike.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    from .session import shared_root
    from .sources import storage

    pkg = _package_dir()
    target = f"{shared_root(spark)}/ticketsmith-pkg-{_fingerprint(pkg)}.zip"
    if not storage.exists(spark, target):
        storage.write_small_bytes(spark, target, _zip_bytes(pkg))
    sc.addPyFile(target)
    _SHIPPED.add(key)
