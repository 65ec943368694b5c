"""Token counts at every prefix of a text, for word-level byte-pair vocabularies.

A text's tokens are the sum over its words, and a word's tokens at every
prefix come from dynamic programming (``prefix_bpe``).  So one pass answers
how many tokens a text has, and where to cut it for any token budget, without
encoding again.  Words repeat: each task keeps the counts of words it has seen.
"""

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.expressions import table
from weblens.llm.prefix_bpe import PrefixEncoder

VOCABULARY = "word_bpe_49k.json"
#: Word counts that a Python worker keeps at most.
CACHED_WORDS = 1_000_000

WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
LATIN_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-ɏ"
LATIN_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
#: Up to U+024F letters and numbers are few ranges; beyond, only the slower library knows them.
LATIN_WORDS = re.compile(f"{CONTRACTIONS}|[{LATIN_LETTERS}]+|[{LATIN_NUMBERS}]|[^{WHITE_SPACE}{LATIN_LETTERS}{LATIN_NUMBERS}]+")
ALL_WORDS = regex.compile(rf"{CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
BEYOND_LATIN = re.compile("[ɐ-\U0010ffff]")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens of texts and of all their prefixes."""

    def __init__(self, content: str):
        model = json.loads(content)
        self.mark = model["model"]["end_of_word_suffix"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
        ranks = {pair: i for i, pair in enumerate(pairs)}
        known = set(model["model"]["vocab"])
        self.encoder = PrefixEncoder(known, lambda a, b: ranks.get((a, b)), self._symbols)
        self.encoder.longest = max(len(t.removesuffix(self.mark)) for t in known)
        special = [t["content"] for t in model["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.letters = byte_letters()
        self.counts: dict[str, int] = {}

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.mark) and token != self.mark:
            inner = token.removesuffix(self.mark)
            return [*inner[:-1], inner[-1] + self.mark]
        return list(token)

    def _states(self, word: str) -> tuple[str, list]:
        letters = "".join(map(self.letters.__getitem__, word.encode()))
        states: list = []
        self.encoder.extend(letters[:-1], states)
        return letters, states

    def _ended(self, letters: str, end: int, states: list) -> int:
        """Tokens of the prefix as a word of its own, whose last symbol carries the end mark."""
        return self.encoder.last_token(letters, end, states, final=letters[end - 1] + self.mark)[0]

    def word(self, word: str) -> int:
        found = self.counts.get(word)
        if found is None:
            if len(self.counts) >= CACHED_WORDS:
                self.counts.clear()
            letters, states = self._states(word)
            found = self.counts[word] = self._ended(letters, len(letters), states)
        return found

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of each prefix of a word, by its characters."""
        letters, states = self._states(word)
        return [self._ended(letters, end, states) for end in accumulate(len(c.encode()) for c in word)]

    def parts(self, text: str | None) -> list[tuple[str, bool]]:
        """Normalised pieces of a text, and whether each is one special token."""
        pieces = self.special.split(text or "") if self.special else [text or ""]
        return [(p if i % 2 else normalised(p), bool(i % 2)) for i, p in enumerate(pieces) if p]

    def text(self, text: str | None) -> int:
        total, counts = 0, self.counts
        for part, special in self.parts(text):
            if special:
                total += 1
                continue
            words = split_words(part)
            try:
                total += sum(map(counts.__getitem__, words))
            except KeyError:
                total += sum(map(self.word, words))
        return total

    def prefixes(self, text: str | None) -> list[int]:
        """Tokens of every prefix of a normalised text, the empty one first.

        A cut inside a word ends that word there, as encoding the prefix would.
        A prefix that ends inside a special token counts as the text before it.
        """
        found, total = [0], 0
        for part, special in self.parts(text):
            if special:
                found += [total] * (len(part) - 1) + [total + 1]
                total += 1
                continue
            at = 0
            for match in word_pattern(part).finditer(part):
                found += [total] * (match.start() - at)
                word = match[0]
                if word[0] == "'" and len(word) > 1:
                    found += [total + sum(map(self.word, split_words(word[:k]))) for k in range(1, len(word) + 1)]
                else:
                    found += [total + n for n in self.word_prefixes(word)]
                total = found[-1]
                at = match.end()
            found += [total] * (len(part) - at)
        return found

    def fitting(self, text: str | None, budget: int) -> int:
        """Characters of the normalised text that whole words of at most ``budget`` tokens reach."""
        total = at = 0
        for part, special in self.parts(text):
            if special:
                if total + 1 > budget:
                    return at
                total += 1
            else:
                for match in word_pattern(part).finditer(part):
                    total += self.word(match[0])
                    if total > budget:
                        return at + match.start()
            at += len(part)
        return at


def normalised(text: str) -> str:
    """Composed characters in small letters, each by itself: a final sigma stays a plain one."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def word_pattern(text: str):
    return ALL_WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS


def split_words(text: str) -> list[str]:
    return word_pattern(text).findall(text)


@lru_cache(maxsize=2)
def token_counter(content: str) -> TokenCounter:
    """One counter per Python worker, so that tasks share its word counts."""
    return TokenCounter(content)


def read_vocabulary(path: str | None, name: str) -> bytes:
    """A vocabulary file, from ``path`` or from the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_tokens(
    documents: DataFrame, budget: int, text: str = "text", vocabulary: str | None = None, output: str = "tokens", keep: list[str] | None = None
) -> DataFrame:
    """Documents with a struct column ``output``: ``n_tokens`` and ``fitting_chars``.

    ``fitting_chars`` is how many characters of the normalised text stay when it is
    cut before the word that would exceed ``budget`` tokens.  NULL and empty texts
    have no tokens.  ``keep`` names the columns to return (all by default); one
    named ``output`` is replaced.  The vocabulary (a few megabytes) is read by the
    driver and sent along.
    """
    content = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary, VOCABULARY).decode())

    @F.pandas_udf("struct<n_tokens: long, fitting_chars: long>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = token_counter(content.value)
        for texts in batches:
            totals = [counter.text(t) for t in texts]
            fitting = [len(t or "") if n <= budget else counter.fitting(t, budget) for t, n in zip(texts, totals, strict=True)]
            yield pd.DataFrame({"n_tokens": totals, "fitting_chars": fitting})

    kept = [F.col(f"`{c}`") for c in keep or documents.columns if c.lower() != output.lower()]
    return documents.select(*kept, counted(F.col(text)).alias(output))


def prefix_token_counts(texts: DataFrame, text: str = "text", vocabulary: str | None = None, output: str = "prefix_tokens") -> DataFrame:
    """Rows with an array ``output``: tokens of every prefix of the normalised text, the empty one first."""
    content = texts.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary, VOCABULARY).decode())

    @F.pandas_udf("array<int>")
    def counted(values: pd.Series) -> pd.Series:
        return values.map(token_counter(content.value).prefixes)

    return texts.withColumn(output, counted(F.coalesce(text, F.lit(""))))


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(documents, limit, keep=["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "tokens.n_tokens", (F.col("tokens.n_tokens") > limit).alias("over_limit"), "tokens.fitting_chars")
