"""Archives by round trip and after damage; nearest neighbours against brute force."""

import base64
import gzip
import hashlib

import numpy as np

from salesledger.llm.neighbours import nearest_neighbours
from salesledger.llm.texts import staged
from salesledger.llm.warc import digest, page_records, read_archives, read_records, write_archives


def test_round_trip(spark, tmp_path):
    html = {1: "<p>é", 2: None, 3: "", 4: "<p>é", 5: "a\r\n\r\nWARC/1.1\r\nb", 6: "x" * 200_000, 7: "<p>é"}
    pages = spark.createDataFrame([(i, None if i % 2 else "http://a/b c\n", h, "") for i, h in html.items()], "page_id long, url string, html string, full string")
    write_archives(pages, f"{tmp_path}/all", file_bytes=1000)
    found = {r.page_id: tuple(r)[1:] for r in page_records(read_archives(spark, f"{tmp_path}/all")).collect()}
    refers = {1: 7, 4: 7, 2: 3}
    body = {i: (h or "").encode() for i, h in html.items()}
    assert found == {i: (len(b), digest(b), "revisit" if i in refers else "response", refers.get(i)) for i, b in body.items()}
    write_archives(pages, f"{tmp_path}/large", min_bytes=1)
    assert page_records(read_archives(spark, f"{tmp_path}/large")).where("record_type = 'revisit'").count() == 2
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def _shuffle_bytes(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(f.length() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_"))


def test_archives_leave_no_shuffled_pages_behind(spark, tmp_path):
    pages = staged(spark.range(300).selectExpr("id page_id", "'' url", "repeat(sha2(string(id % 200), 512), 50) html"), "pages")
    before, limit = _shuffle_bytes(spark), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        write_archives(pages, f"{tmp_path}/all")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert _shuffle_bytes(spark) <= before + 20_000
    kinds = page_records(read_archives(spark, f"{tmp_path}/all")).groupBy("record_type").count().collect()
    assert {tuple(k) for k in kinds} == {("response", 200), ("revisit", 100)}


def _record(payload: bytes) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:{digest(payload)}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def test_salvage():
    """Deliberately damaged archives, made up for the test."""
    a, b, c = (_record(x) for x in (b"one", b"two", b"three"))
    for wrap in (bytes, gzip.compress):
        x, y, z = wrap(a), wrap(b), wrap(c)
        damaged = y[:-12] + b"????" + y[-8:]
        found = list(read_records(x + damaged + z))
        assert [r.payload for r in found if not r.problem] == [b"one", b"three"]
        assert [(r.start, r.end) for r in found if r.problem] == [(len(x), len(x + damaged))]
        found = list(read_records(b"junk" + x + z[:-9]))
        assert [r.payload for r in found if not r.problem] == [b"one"]
        assert [(r.start, r.end) for r in found if r.problem] == [(0, 4), (4 + len(x), len(x + z) - 5)]
    assert list(read_records(b"")) == []


def test_digests_of_all_kinds():
    """Records whose digests other writers made, some of them wrong on purpose."""
    sha256, md5, sha1 = (hashlib.new(n, b"one") for n in ("sha256", "md5", "sha1"))
    right = [f"sha-256:{sha256.hexdigest()}", f"SHA256:{base64.b64encode(sha256.digest()).decode()}", f"md5:{md5.hexdigest().upper()}",
             f"sha1:{sha1.hexdigest()}", sha1.hexdigest(), f"sha1:{digest(b'one').lower()}", "blake9:abc"]
    wrong = [f"sha256:{sha1.hexdigest()}", f"md5:{md5.hexdigest()[:-1]}0x", f"sha1:{digest(b'two')}"]
    for stated in right + wrong:
        head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: {stated}\r\nContent-Length: 3\r\n\r\n"
        assert [bool(r.problem) for r in read_records(head.encode() + b"one\r\n\r\n")] == [stated in wrong], stated


def test_many_members():
    """Each member is unpacked on its own: copying the rest of the file for each would take minutes."""
    members = [gzip.compress(_record(b"x" * (i % 7 * 30_000))) for i in range(50)]
    data = b"".join(members * 400)
    assert len(data) > 1_000_000 and sum(not r.problem for r in read_records(data)) == 20_000


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((700, 24)).astype("f4")
    vectors[50:250] = vectors[0]  # a large group of copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, ""), (1000, [0.0] * 24, ""), (1100, [float("nan")] * 24, ""), (1200, [1.0, None] * 12, ""), (1300, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=7, at_once=5).toPandas()
    exact, hits = vectors.astype("f8"), 0
    assert set(found.query_id) == set(range(0, 700, 50))
    for q, own in found.sort_values("rank").groupby("query_id"):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        far[q] = np.inf
        nearest = np.lexsort((np.arange(700), far))[:7]
        hits += len(set(nearest) & set(own.vec_id))
        assert np.allclose(far[own.vec_id], own.score, rtol=1e-12) and list(own["rank"]) == list(range(1, 8))
    assert hits >= 0.98 * len(found)
    few = table.where("vec_id in (0, 100, 300)")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(table.limit(0), table).count() == 0
