import random
from collections import Counter

import corpus_pipeline


def test_rows_with_repeated_and_null_ids(spark, small, scratch):
    """Made-up texts: copies under one id, under none, and different texts that share an id and a passage."""
    rnd = random.Random(8)
    text = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    copied, unnamed, passage = text(40), text(40), text(20)
    one, other = f"{passage} {text(60)}", f"{text(60)} {passage}"
    rows = [(1, copied), (1, copied), (None, unnamed), (None, unnamed), (2, one), (2, other), (3, text(40))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for k, stage in enumerate((corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_repeated_passages)):
        stage(spark, docs.coalesce(1), small).write.parquet(f"{scratch}/corpus/{k}")
        docs = spark.read.parquet(f"{scratch}/corpus/{k}")
    left = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert Counter(left) == Counter([(1, copied), (None, unnamed), (2, one), (2, other.removesuffix(f" {passage}")), rows[-1]])
    mixed = {(r["doc_id"], r["text"]) for r in corpus_pipeline.mix(spark, docs, small).collect()}
    assert mixed <= set(left)
