import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from weblens.llm.sentencepiece_codec import MODEL, decode_pieces, encode_pieces
from weblens.llm.token_counts import VOCABULARY, count_tokens, normalised, prefix_token_counts


@pytest.fixture(scope="module")
def texts(spark):
    rnd = random.Random(2)
    made = ["".join(rnd.choice("abcdesthe rin'!1 éß日  \n") for _ in range(50)) for _ in range(150)]
    made += ["it's <|endoftext|> we'll ΣΑΣ", "    spaces   ", "", "a" * 300]
    return spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")


def test_counts_equal_the_tokenizer_at_every_prefix(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

    def count(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    for row in count_tokens(texts, 10).collect():
        assert row["tokens"]["n_tokens"] == count(row["text"])
        assert count(normalised(row["text"])[: row["tokens"]["fitting_chars"]]) <= 10
    for row in prefix_token_counts(texts.where("doc_id < 40")).collect():
        text = normalised(row["text"])
        assert row["prefix_tokens"] == [count(text[:k]) for k in range(len(text) + 1)]


def test_pieces_equal_the_library_and_decode_to_the_text(texts):
    processor = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    for row in decode_pieces(encode_pieces(texts), output="decoded").collect():
        assert row["piece_ids"] == processor.encode(row["text"])
        assert row["decoded"] == row["text"]


def test_odd_rows(odd_documents):
    counted = count_tokens(odd_documents, 5).collect()
    assert len(counted) == odd_documents.count()
    assert [r["tokens"]["n_tokens"] for r in counted if not r["text"]] == [0, 0]
    assert all(r["piece_ids"] == [] for r in encode_pieces(odd_documents).collect() if not r["text"])
    assert count_tokens(odd_documents.limit(0), 5).count() == encode_pieces(odd_documents.limit(0)).count() == 0
