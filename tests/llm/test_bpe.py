import base64
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from roadpulse.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def texts():
    draw = random.Random(4)
    signs = "  aeiouthnsrl<>|{}()\n\t=+-_0123456789'éñ漢字\U0001F600\x1c\xa0"
    return [None, "", " ", "a" * 3000, " " * 500 + "x", "it's we'll  \n\n end ", "<|endoftext|>", *("".join(draw.choices(signs, k=draw.randint(1, 40))) for _ in range(2000))]


def test_ids_and_texts(spark, vocabulary, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id long, text string")
    coded = docs.withColumn("ids", bpe.token_ids(F.col("text"), vocabulary)).withColumn(
        "back", bpe.text_of(F.col("ids"), vocabulary)).withColumn("both", bpe.round_trip(F.col("text"), vocabulary))
    for r in coded.collect():
        assert r.ids == library.encode_ordinary(r.text or "") and r.back == (r.text or "")
        assert (r.both.ids, r.both.text) == (r.ids, r.back)


def test_dropped_states_change_nothing(monkeypatch, vocabulary, library):
    monkeypatch.setattr(bpe, "MOST_STATES", 5)
    monkeypatch.setattr(bpe, "MOST_WORDS", 5)
    encoder = bpe.Encoder(vocabulary)
    assert all(encoder.encode(t).tolist() == library.encode_ordinary(t) for t in texts()[1:500])


def test_neighbours_stay_apart_as_merging_leaves_them(vocabulary):
    """Against merging the two tokens' bytes pair by pair, for tokens cut out of longer strings."""
    transducer, draw = bpe.Transducer(vocabulary), random.Random(5)
    ranks, tokens = transducer.ranks, sorted(transducer.ranks, key=transducer.ranks.get)
    found = {True: 0, False: 0}
    for _ in range(20_000):
        both = draw.choice(tokens) + draw.choice([b" ", *draw.choices(tokens, k=3)])[:draw.randint(0, 9)]
        if len(both) < 2:
            continue
        cut = draw.randrange(1, len(both))
        if both[:cut] in ranks and both[cut:] in ranks:
            parts = [both[i:i + 1] for i in range(len(both))]
            while (joins := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]):
                at = min(joins)[1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            apart = parts == [both[:cut], both[cut:]]
            assert transducer.follows(ranks[both[:cut]], ranks[both[cut:]]) == apart
            found[apart] += 1
    assert min(found.values()) > 100


def test_characters_wait_for_their_last_byte(monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "DECODE_STEP", 1)
    tokens = {i: bytes([i]) for i in range(256)}
    assert [p for p in bpe.decode_stream(list("é\U0001F600".encode()), tokens) if p] == ["é", "\U0001F600"]
    assert "".join(bpe.decode_stream([0xC3], tokens)) == "�"


def test_encoder_keeps_nothing_after_a_task(spark, vocabulary):
    """Python workers run many tasks: what one task kept for reuse must not fill the next one's memory."""
    from collections.abc import Iterator

    import pyarrow as pa

    def kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = bpe.encoder_of(vocabulary)
        yield from (pa.array([len(encoder.first) + len(encoder.others) + len(encoder.transducer.states)] * len(b)) for b in batches)

    docs = spark.range(0, 8, 1, 4).select(F.concat(F.lit("some words "), F.col("id").cast("string"), F.lit(" antidisestablishmentarianism")).alias("text"))
    assert docs.select(F.size(bpe.token_ids(F.col("text"), vocabulary)).alias("n")).agg(F.min("n")).first()[0] > 4
    assert docs.select(F.arrow_udf(kept, "long")("text").alias("n")).agg(F.max("n")).first()[0] == 0
