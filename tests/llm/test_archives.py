"""Archives with archives inside their payloads, and archives that end too early."""

from __future__ import annotations

import glob
import random

from watchlog.llm.warc import read_warc, write_warc


def written(spark, path: str, rows: list[tuple]) -> bytes:
    """The bytes of all archives that hold the rows, one after the other."""
    write_warc(spark.createDataFrame(rows, "id string, url string, body binary").coalesce(1), path, "id", "body", "url")
    return b"".join(open(name, "rb").read() for name in sorted(glob.glob(f"{path}/part-*")))


def test_archives_inside_payloads_and_cut_off_records(spark, tmp_path):
    # Made-up payloads of random bytes, which compression leaves as they are.
    rng = random.Random(3)
    inner, other = (written(spark, str(tmp_path / name), [(f"{name} {i}", "u", rng.randbytes(9_000)) for i in range(6)]) for name in ("inner", "other"))
    rows = [("a", "u", b"small"), ("b", "u", inner), ("c", "u", rng.randbytes(3_000)), ("d", "u", b"x" + other)]
    outer = written(spark, str(tmp_path / "outer"), rows)
    assert outer.count(b"\x1f\x8b\x08") > len(rows)
    for size in (1_000, 20_000, 16_000_000):
        found = {r.record_id: (r.record_type, r.payload_bytes, bytes(r.payload)) for r in read_warc(spark, str(tmp_path / "outer"), size).collect()}
        assert found == {name: ("response", len(body), body) for name, _, body in rows}

    folder = tmp_path / "cut"
    folder.mkdir()
    (folder / "part-0").write_bytes(outer[:-2_000])
    (folder / "empty").write_bytes(b"")
    for size in (1_000, 16_000_000):
        found = read_warc(spark, str(folder), size).collect()
        kinds = sorted((r.record_type, r.payload is None) for r in found)
        assert all(r.record_id in "abcd" for r in found) and kinds[-1] == ("truncated", True) and {k for k, _ in kinds[:-1]} == {"response"}


def test_empty_tables_and_clashing_columns(spark, tmp_path):
    frame = spark.createDataFrame([("a", "u", b"x", "old"), ("a", "u", b"x", "old")], "id string, url string, body binary, SHA1 string")
    for name, rows in (("none", frame.limit(0)), ("twice", frame)):
        write_warc(rows, str(tmp_path / name), "id", "body", "url")
        assert [r.record_type for r in read_warc(spark, str(tmp_path / name)).collect()] == ["response"] * rows.count()
