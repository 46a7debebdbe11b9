import json
import os
import tempfile

from tessera.streaming.rate_stream import ingest_available, payload_preview


def _doc(name, items):
    # Made-up rate document for the test.
    return {"reporting_entity_name": name, "version": "1.0",
            "in_network": [{"billing_code": str(i), "negotiated_rates": []} for i in range(items)]}


def _write(folder, name, doc, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    os.utime(path, (mtime, mtime))


def _rows(df):
    return sorted((r.file_name, r.header_key, r.ordinal) for r in df.collect())


def test_restart_adds_only_new_files_and_reset_reloads(spark):
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, base = os.path.join(root, "in"), os.path.join(root, "state")
    os.makedirs(landing)
    _write(landing, "a.json", _doc("A", 3), 1_700_000_000)
    first = _rows(ingest_available(spark, landing, base))
    assert first == [("a.json", "", 0)] + [("a.json", "in_network", i) for i in range(3)]
    again = _rows(ingest_available(spark, landing, base))
    assert again == first
    _write(landing, "b.json", _doc("Bé", 2), 1_700_000_100)
    more = _rows(ingest_available(spark, landing, base))
    assert more == sorted(first + [("b.json", "", 0), ("b.json", "in_network", 0), ("b.json", "in_network", 1)])
    reset = _rows(ingest_available(spark, landing, base, reset=True))
    assert reset == more
    header = [r for r in ingest_available(spark, landing, base).collect() if r.file_name == "b.json" and r.header_key == ""]
    assert json.loads(header[0].json_payload)["reporting_entity_name"] == "Bé"


def test_empty_folder_gives_empty_table(spark):
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    landing = os.path.join(root, "in")
    os.makedirs(landing)
    assert ingest_available(spark, landing, os.path.join(root, "state")).count() == 0


def test_gzipped_documents_are_read(spark):
    import gzip

    root = tempfile.mkdtemp(prefix="tessera-stream-")
    landing = os.path.join(root, "in")
    os.makedirs(landing)
    with gzip.open(os.path.join(landing, "c.json.gz"), "wt", encoding="utf-8") as fh:
        json.dump(_doc("C", 2), fh)
    out = ingest_available(spark, landing, os.path.join(root, "state"))
    assert _rows(out) == [("c.json", "", 0), ("c.json", "in_network", 0), ("c.json", "in_network", 1)]
    prev = payload_preview(out).collect()
    assert all(len(r.preview) <= 20 for r in prev)


def test_old_file_that_arrives_late_loads_once(spark):
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, base = os.path.join(root, "in"), os.path.join(root, "state")
    os.makedirs(landing)
    _write(landing, "new.json", _doc("N", 1), 1_700_000_000)
    first = _rows(ingest_available(spark, landing, base))
    _write(landing, "old.json", _doc("O", 1), 1_700_000_000 - 365 * 86_400)
    late = sorted([*first, ("old.json", "", 0), ("old.json", "in_network", 0)])
    assert _rows(ingest_available(spark, landing, base)) == late
    assert _rows(ingest_available(spark, landing, base)) == late
