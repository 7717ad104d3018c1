import random
from collections import Counter

from roadpulse.llm import spelling

LETTERS = "abé"


def edits(word):
    """All words one edit away."""
    for i in range(len(word) + 1):
        yield from (word[:i] + x + word[i:] for x in LETTERS)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + x + word[i + 1:] for x in LETTERS if x != word[i])


def restated(counts):
    near = {w: {e for e in edits(w) if e in counts} for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def test_variants_equal_a_restatement(spark):
    draw = random.Random(7)
    counts = {"".join(draw.choices(LETTERS, k=draw.choice([5, 5, 6, 7, 8]))): draw.choice([3, 3, 4, 8, 20, 100]) for _ in range(900)}
    long = "".join(draw.choices(LETTERS, k=700))
    counts |= {long: 50, long[:300] + long[301:]: 9, long[1:]: 3, "a" * 30: 7, "a" * 31: 14, "a" * 32: 40}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts) and set(rows) == restated(counts)


def test_words_are_counted(spark):
    texts = ["Hello hello,HELLO 'Été' été naïvé", None, "", "x" * 100000, "shorт short"]
    words = spark.createDataFrame([(t,) for t in texts], "text string").select(spelling.words_of("text").alias("w")).collect()
    assert [r.w for r in words] == [["hello"] * 3 + ["Été", "été", "naïve"], [], [], ["x" * 100000], ["shor", "short"]]
    rows = spark.createDataFrame([(w,) for w in ["hello"] * 3 + ["worlds"] * 2 + ["four"] * 9 + [None]], "word string")
    assert Counter(map(tuple, spelling.count_words(rows).collect())) == {("hello", 3): 1}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_no_vocabulary_is_broadcast(spark, tmp_path, monkeypatch):
    spark.createDataFrame([("hello", 9), ("hallo", 3), ("hullo", 3)], "word string, n long").write.parquet(str(tmp_path / "words"))
    plans, stored = [], spelling.stage
    plan = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString())
    monkeypatch.setattr(spelling, "stage", lambda df, job: (plan(df), stored(df, job))[1])
    found = spelling.group_variants(spark.read.parquet(str(tmp_path / "words")))
    plan(found)
    assert found.count() == 3 and sum("SortMergeJoin" in p for p in plans) >= 2 and not any("Broadcast" in p for p in plans)
