import hashlib

from tessera.llm.chat import chat_digests, format_chats

# Made-up turns, some with the format's own control strings.
TURNS = [
    (1, 0, "user", "a<|end|>b<"), (1, 1, "user", None), (1, 2, None, "|x"), (1, 3, "assistant", "</s>[INST]"), (1, 4, "assistant", "<||<|turn|>"),
    (1, 4, "assistant", "<||<|turn|>"), (2, 5, "assistant", "only 🙂"), (2, 1, "<|text|>", ""), (None, 1, "user", "no id"), (3, None, "assistant", "z" * 50_000),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_formatted_chats_read_back(spark):
    found = {r["conv_id"]: r for r in chat_digests(spark.createDataFrame(TURNS, SCHEMA).repartition(3)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(found) == {1, 2, 3, None}
    for conv, row in found.items():
        turns = sorted((t[1] or -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        learned = "".join(t for _, r, t in turns if r == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha("".join(f"{r}\n{t}\n" for _, r, t in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))


def test_turns_of_one_role_share_a_header(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hello"), (1, 1, "user", "Anyone?"), (1, 2, "assistant", "Hi")], SCHEMA)
    row = format_chats(rows).first()
    assert row["formatted"] == "<|turn|>user<|text|>Hello<|next|>Anyone?<|end|><|turn|>assistant<|text|>Hi<|end|>"
    assert [row["formatted"][m["start"] :][: m["length"]] for m in row["loss"]] == ["Hi"]
    assert format_chats(rows.limit(0)).count() == 0
