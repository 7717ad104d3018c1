"""Byte-level BPE: texts to token ids and back, for vocabularies stored as token ranks.

The merge rules are run as a finite-state transducer that is determinised while it reads. A state holds the
tokens that may still be growing and the last token of what has been read; tokens are emitted once none is
growing, at the latest where a piece of the split text ends. States and encoded words are kept for reuse within a
task; they are dropped together when they grow too many, and when the task ends.

The transducer rests on one property of BPE: a row of tokens is the encoding of its bytes exactly if each
pair of neighbours is the encoding of the pair's bytes.
"""

import base64
import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, islice
from operator import getitem

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WORD_START = re.compile(r" (?=\S)")
MOST_STATES = 200_000
MOST_WORDS = 250_000
#: Bytes read before looking whether tokens can be emitted.
READ_STEP = 32
#: Token ids whose bytes are decoded in one step.
DECODE_STEP = 8192


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file's content; the default is byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class State(dict):
    """The next states by byte, each found when first asked for.

    ``starts`` are the starts of tokens that may still grow, with the token before each; ``token`` is the last
    token of what has been read; ``settled``, if no earlier token can still grow.
    """

    __slots__ = ("find", "starts", "token", "length", "settled")

    def __init__(self, find: Callable[["State", int], "State"], starts: tuple[int, ...], token: int, length: int):
        self.find, self.starts, self.token, self.length = find, starts, token, length
        self.settled = len(starts) == 1

    def __missing__(self, byte: int) -> "State":
        found = self[byte] = self.find(self, byte)
        return found


class Transducer:
    """Tokens are held in a byte trie; a start is packed as trie node and, in the low bits, token before."""

    LOW = 24
    NONE = (1 << LOW) - 1

    def __init__(self, vocabulary: bytes):
        rows = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.trie: dict[int, int] = {}
        self.ending: dict[int, tuple[int, int]] = {}
        inner = set()
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                inner.add(node)
                node = self.trie.setdefault(node << 8 | byte, len(self.trie) + 1)
            self.ending[node] = rank, len(token)
        self.leaves = set(self.ending) - inner
        self.undo_merges()
        self.forget()

    def forget(self) -> None:
        self.first = State(self.step, (self.NONE,), -1, 0)
        self.states: dict[tuple, State] = {}

    def undo_merges(self) -> None:
        """Find the two tokens that each longer token is merged from, in order of rank."""
        self.heads: dict[int, int] = {}
        self.tails: dict[int, int] = {}
        known, self.ranks = self.ranks, {}
        for token, rank in sorted(known.items(), key=lambda entry: entry[1]):
            for at in range(1, len(token)):
                head, tail = self.ranks.get(token[:at]), self.ranks.get(token[at:])
                if head is not None and tail is not None and self.follows(head, tail):
                    self.heads[rank], self.tails[rank] = head, tail
                    break
            self.ranks[token] = rank

    def follows(self, before: int, token: int) -> bool:
        """Whether token can come next after the token before (NONE: at the start).

        Merges are undone from the latest back. The two tokens stay apart if what touches at their border never
        merges earlier than what it became part of; of equal ranks, the left pair merges first.
        """
        if before == self.NONE:
            return True
        ranks, tokens, heads, tails = self.ranks, self.tokens, self.heads, self.tails
        limit = len(tokens)
        while True:
            if ranks.get(tokens[before] + tokens[token], limit) < limit:
                return False
            if before > token:
                if before not in tails:
                    return True
                limit, before = before, tails[before]
            elif token in heads:
                limit, token = token + 1, heads[token]
            else:
                return True

    def step(self, state: State, byte: int) -> State:
        """Find the state after one more byte."""
        low, none, trie = self.LOW, self.NONE, self.trie
        starts, last, length = [], -1, 0
        for start in state.starts:
            node = trie.get(start >> low << 8 | byte)
            if node is None:
                continue
            before = start & none
            if last < 0 and node in self.ending:
                token, size = self.ending[node]
                if self.follows(before, token):
                    last, length = token, size
            if node not in self.leaves:
                starts.append(node << low | before)
        starts.append(last)
        key = tuple(starts)
        if (found := self.states.get(key)) is None:
            found = self.states[key] = State(self.step, key, last, length)
        return found

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of a split text."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        if len(self.states) > MOST_STATES:
            self.forget()
        ids, state, read = [], self.first, []
        for at in range(0, len(piece), READ_STEP):
            read += islice(accumulate(piece[at:at + READ_STEP], getitem, initial=state), 1, None)
            state = read[-1]
            if state.settled:
                ids += emit(read)
                read = []
        return ids + emit(read)


def emit(read: list[State]) -> list[int]:
    """Follow the last tokens back from the end of what was read."""
    ids, at = [], len(read)
    while at > 0:
        last = read[at - 1]
        ids.append(last.token)
        at -= last.length
    return ids[::-1]


class Words(dict):
    """Encoded words by text, each as the bytes of its 32-bit ids; emptied when full.

    A word is what stands between two single spaces that open a word each. The split pattern always starts
    a new piece at such a space, so words can be encoded one by one. ``opening`` goes before each word.
    A word of several pieces is put together from theirs; ``inner`` holds the pieces after its first.
    """

    def __init__(self, transducer: Transducer, opening: str, inner: "Words | None" = None):
        super().__init__()
        self.transducer, self.opening, self.inner = transducer, opening, self if inner is None else inner

    def __missing__(self, word: str) -> bytes:
        text = self.opening + word
        first, *others = [text] if word.isalpha() else SPLIT.findall(text) or [""]
        if others:
            ids = self[first[len(self.opening):]] + b"".join(map(self.inner.__getitem__, others))
        else:
            ids = array("i", self.transducer.encode(first.encode())).tobytes()
        if len(word) <= 64:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    def __init__(self, vocabulary: bytes):
        self.transducer = Transducer(vocabulary)
        self.first = Words(self.transducer, "")
        self.others = Words(self.transducer, " ", self.first)

    def encode(self, text: str) -> np.ndarray:
        first, *others = WORD_START.split(text)
        return np.frombuffer(self.first[first] + b"".join(map(self.others.__getitem__, others)), np.int32)

    def forget(self) -> None:
        """Give back the memory of what was kept for reuse."""
        self.first.clear()
        self.others.clear()
        self.transducer.forget()


@lru_cache(1)
def encoder_of(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


def decode_stream(ids: list[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text as it becomes certain: bytes of an unfinished character wait for the next tokens."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), DECODE_STEP):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[at:at + DECODE_STEP])))
    yield decoder.decode(b"", True)


def encode_texts(texts: pa.Array, vocabulary: bytes) -> pa.ListArray:
    encoder = encoder_of(vocabulary)
    found = [encoder.encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.empty(0, np.int32))


def decode_ids(lists: pa.ListArray, vocabulary: bytes) -> pa.StringArray:
    tokens = encoder_of(vocabulary).transducer.tokens
    rows = (x.values.to_numpy().tolist() if x.is_valid else None for x in lists)
    return pa.array((None if ids is None else "".join(decode_stream(ids, tokens)) for ids in rows), pa.string())


def task_udf(work: Callable[[pa.Array], pa.Array], vocabulary: bytes, returns: str) -> Callable[..., Column]:
    """A UDF that frees the encoder's memory at the end of each task, as Python workers outlive their tasks."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            yield from map(work, batches)
        finally:
            encoder_of(vocabulary).forget()
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, returns)


def token_ids(text: Column, vocabulary: bytes) -> Column:
    """Ids of each text, without special tokens, as array<int>. Null and empty texts have none."""
    return task_udf(lambda texts: encode_texts(texts, vocabulary), vocabulary, "array<int>")(text)


def text_of(ids: Column, vocabulary: bytes) -> Column:
    """The text that token ids stand for. A null list gives null; bytes that are no UTF-8 give U+FFFD."""
    return task_udf(lambda lists: decode_ids(lists, vocabulary), vocabulary, "string")(ids)


def round_trip(text: Column, vocabulary: bytes) -> Column:
    """Each text's ids and the text decoded from them, as a struct.

    Asking for both ``token_ids`` and ``text_of`` it in one query would encode every text twice.
    """

    def both(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, decode_ids(ids, vocabulary)], ["ids", "text"])

    return task_udf(both, vocabulary, "ids array<int>, text string")(text)
