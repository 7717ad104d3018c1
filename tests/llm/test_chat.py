import base64
import hashlib
import os

import tiktoken
from pyspark.sql import functions as F

from roadpulse.llm import chat

# Made-up turns for these tests.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi <|im_end|>"), (1, 2, "assistant", r"a<\|b <|im_start|>assistant <\\|"),
    (2, 0, "user", None), (2, 1, "assistant", ""), (2, 1, "assistant", "x" * 50), (2, None, None, "no turn"),
    (3, 0, "assistant", "word " * 700), (3, 1, "user", "<"), (3, 2, "assistant", "|>"),
    *[(4, 0, "system", "rules apply")], *[(4, t, ("user", "assistant")[t % 2 == 0], f"turn {t} says é " * (t % 17)) for t in range(1, 200)],
]


def expected(rows):
    out = {}
    key = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv, _, role, text in sorted(rows, key=key):
        said, targets, n = out.get(conv, ("", "", 0))
        role, text = role or "", text or ""
        out[conv] = (said + f"{role}\n{text}\n", targets + (text if role == "assistant" else ""), n + 1)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return {c: (n, digest(said), len(targets), digest(targets)) for c, (said, targets, n) in out.items()}


def frame(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("clash"))


def test_round_trip_and_each_target_once(spark):
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.conversation_digests(frame(spark, TURNS)).collect()}
    assert got == expected(TURNS)


def test_stored_conversations_round_trip(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/sf0.01/conversations.parquet")
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.conversation_digests(turns).collect()}
    assert got == expected([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()])


def test_windows_keep_the_system_turn_and_the_budget(spark):
    windows = chat.format_windows(frame(spark, TURNS).where("conv_id = 4"), budget=400, history=100)
    rows = windows.withColumn("tokens", chat.count_tokens(F.regexp_replace("text", r"<\|im_(start|end)\|>", ""))).orderBy("window").collect()
    assert len(rows) > 5
    assert all(r.text.startswith("<|im_start|>system\nrules apply<|im_end|>\n") for r in rows)
    assert all(r.repeated > 1 for r in rows[1:]) and all(r.tokens <= 400 for r in rows)


def test_long_turns_leave_less_room_for_history(spark):
    # Made-up turns: the long ones stand between the stride and the budget.
    short = [(t, "user", "w " * 46) for t in range(1, 11)]
    rows = [(c, t, role, text) for c, rules in ((5, "be brief"), (6, "rule " * 200))
            for t, role, text in [(0, "system", rules), *short, (11, "assistant", "w " * 900), (12, "user", "w " * 20)]]
    windows = chat.format_windows(frame(spark, rows))
    got = windows.withColumn("tokens", chat.count_tokens(F.regexp_replace("text", r"<\|im_(start|end)\|>", ""))).collect()
    assert max(r.tokens for r in got) <= 1024
    long = {r.conv_id: r for r in got if "w " * 900 in r.text and r.loss}
    assert "be brief" in long[5].text and long[5].repeated == 3 and long[6].repeated == 2
    assert {r.conv_id: r.n_turns for r in chat.conversation_digests(frame(spark, rows)).collect()} == {5: 13, 6: 13}


def test_scripts_without_spaces_keep_the_budget(spark):
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    tokenizer = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={"<|im_start|>": len(ranks), "<|im_end|>": len(ranks) + 1})
    # Made-up turns.
    said = ["今天天气很好我们去公园散步吧" * 3, "วันนี้อากาศดีมากเราไปเดินเล่นกันเถอะ" * 2, "The weather is fine today, so we walk to the park. " * 4]
    rows = [(7, t, ("user", "assistant")[t % 2], said[t // 20]) for t in range(60)]
    windows = chat.format_windows(frame(spark, rows), budget=600, history=100).collect()
    assert max(len(tokenizer.encode(w.text, allowed_special="all")) for w in windows) <= 600


def test_long_conversations_fill_their_windows(spark):
    rows = [(8, t, ("user", "assistant")[t % 2], "word " * 56) for t in range(400)]
    windows = chat.format_windows(frame(spark, rows)).collect()
    assert len(windows) <= 400 * 60 / (1024 - 256) + 1
    assert all(w.text.count("<|im_start|>") - w.repeated > 1 for w in windows[:-1])


def test_empty_table(spark):
    assert chat.format_windows(frame(spark, TURNS).limit(0)).count() == 0
