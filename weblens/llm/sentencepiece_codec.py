"""SentencePiece encoding and decoding by forward search over shared prefixes.

A text is cut into words that keep their leading space mark, and before the
punctuation behind a word where no piece reaches over that border.  The distinct new
words of a batch are sorted, which lines them up as a depth-first walk through
their trie: each word starts from the forward states of the prefix it shares
with the word before.  A state is the best last piece of that prefix.  The
vocabularies read here rank merges instead of summing piece scores, so "best"
means the piece that the merges leave standing (``prefix_bpe``).
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblens.llm.expressions import table
from weblens.llm.prefix_bpe import PrefixEncoder
from weblens.llm.token_counts import read_vocabulary

MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
#: Encoded words of one generation; a Python worker keeps two at most.
CACHED_WORDS = 250_000
#: Pairs of neighbouring pieces whose verdict a Python worker keeps at most.
CACHED_PAIRS = 300_000
#: Texts that are encoded and handed on together.
TEXTS_AT_ONCE = 1000
#: Kinds of vocabulary entries and models in the format's own numbering.
NORMAL, BYTE, MERGE_RANKED = 1, 6, 2


class PieceCodec:
    """Piece ids of texts and back, for one merge-ranked vocabulary with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.trainer_spec.model_type != MERGE_RANKED or proto.normalizer_spec.precompiled_charsmap or not proto.trainer_spec.byte_fallback:
            raise ValueError("only merge-ranked models with byte fallback and no character rules are supported")
        self.prefix = SPACE_MARK if proto.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        ranks = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL and len(p.piece) > 1}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ids):
            raise ValueError("pieces that reach over a space are not supported")
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.pieces = [p.piece.replace(SPACE_MARK, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        for value, i in self.bytes.items():
            self.pieces[i] = bytes([value])
        self.encoder = PrefixEncoder(self.ids, lambda a, b: ranks.get(a + b))
        self.words_pattern = self._words_pattern()
        self.single = {piece: (i,) for piece, i in self.ids.items()}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.former_words: dict[str, tuple[int, ...]] = {}

    def _words_pattern(self) -> re.Pattern:
        """Words with the space marks before them, and punctuation with the word behind it.

        Letters that some piece joins to a following punctuation mark count as punctuation.
        """
        joined = {m[0] for piece in self.ids for m in re.findall(rf"(?=(\w[^\w{SPACE_MARK}]))", piece)}
        letters = re.escape("".join(sorted(joined)))
        letter = rf"[^\W{letters}]"
        other = rf"(?:[^\w{SPACE_MARK}]|[{letters}])" if letters else rf"[^\w{SPACE_MARK}]"
        return re.compile(rf"{SPACE_MARK}*{letter}+|{SPACE_MARK}*{other}+{letter}*|{SPACE_MARK}+")

    def marked_words(self, text: str | None) -> list[str]:
        return self.words_pattern.findall(self.prefix + text.replace(" ", SPACE_MARK)) if text else []

    def learn(self, words: set[str]) -> None:
        """Encode new words in sorted order, each from the states of the prefix it shares with the last.

        Most words occur once.  When the store is full, a new one begins, which takes
        over what is used again, and what was in the one before that is forgotten.
        """
        if len(self.words) + len(words) > CACHED_WORDS:
            self.words, self.former_words = {}, self.words
        new = words.difference(self.words)
        known = new.intersection(self.former_words)
        self.words.update((w, self.former_words[w]) for w in known)
        before, last, found = "", [""], [()]  # of every prefix of the word: its last piece, and its ids
        for word in sorted(new - known):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], found[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start, piece = self.last_piece(word, end, last)
                last.append(piece)
                found.append(found[start] + self.piece_ids(piece))
            self.words[word] = found[-1]
            before = word

    def last_piece(self, word: str, end: int, last: list[str]) -> tuple[int, str]:
        """Start and text of the last piece of ``word[:end]``, given those of all shorter prefixes."""
        for start in range(max(0, end - self.encoder.longest), end):
            piece = word[start:end]
            if piece in self.ids:
                pair = (last[start], piece)
                fits = self.pairs.get(pair)
                if fits is None:
                    fits = self.encoder.side_by_side(*pair) if start else self.encoder.edges(piece) is not None
                    if len(self.pairs) >= CACHED_PAIRS:
                        self.pairs.clear()
                    self.pairs[pair] = fits
                if fits:
                    return start, piece
        return end - 1, word[end - 1 : end]

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        """The id of a piece, or those of its bytes when the vocabulary lacks it."""
        found = self.single.get(piece)
        return found if found is not None else tuple(self.bytes[b] for b in piece.encode())

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        words = [self.marked_words(t) for t in texts]
        self.learn({w for each in words for w in each})
        return [np.fromiter(chain.from_iterable(map(self.words.__getitem__, each)), np.int32) for each in words]

    def decode(self, ids) -> str:
        text = b"".join(map(self.pieces.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, so that tasks share its words."""
    return PieceCodec(model)


def encode_pieces(documents: DataFrame, text: str = "text", model: str | None = None, output: str = "piece_ids", round_trip: str | None = None) -> DataFrame:
    """Documents with an array column ``output`` of piece ids; none for NULL and empty texts.

    ``round_trip`` names a column that tells whether decoding gives the text back.
    Columns of these names are replaced.
    """
    content = documents.sparkSession.sparkContext.broadcast(read_vocabulary(model, MODEL))
    names = [n for n in (output, round_trip) if n]
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in {n.lower() for n in names}]
    rows = documents.select(*kept, F.col(text).alias("__text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hands on few texts at a time, so that a task never holds the pieces of a whole batch."""
        codec = piece_codec(content.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = part.column(part.num_columns - 1).to_pylist()
                ids = codec.encode(texts)
                columns = [*part.columns[:-1], pa.array(ids, pa.list_(pa.int32()))]
                if round_trip:
                    columns.append(pa.array([codec.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts, strict=True)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], *names])

    schema = T.StructType(rows.schema.fields[:-1]).add(output, T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(encoded, schema.add(round_trip, T.BooleanType()) if round_trip else schema)


def decode_pieces(documents: DataFrame, ids: str = "piece_ids", model: str | None = None, output: str = "text") -> DataFrame:
    """Documents with a column ``output``: the text of their piece ids; NULL ids give an empty text."""
    content = documents.sparkSession.sparkContext.broadcast(read_vocabulary(model, MODEL))

    @F.pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        codec = piece_codec(content.value)
        return pd.Series([codec.decode([] if v is None else v.tolist()) for v in values], dtype=object)

    return documents.withColumn(output, decoded(F.col(ids)))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    encoded = encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), round_trip="round_trip")
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip")
