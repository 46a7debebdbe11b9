import pyarrow as pa

from tessera.llm.batches import by_text_size


def test_texts_are_worked_on_a_megabyte_at_a_time():
    texts = ["x" * 400_000] * 5 + [None, "y" * 3_000_000, ""]
    parts = list(by_text_size(iter([pa.record_batch({"text": texts})]), "text"))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert all(p.num_rows == 1 or sum(len(t or "") for t in p.column("text").to_pylist()) <= 1_000_000 for p in parts)
