import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import collect_by_doc_id, generate_text, make_texts_df
from tripmart.llm.queries import read_documents, token_counts
from tripmart.llm.tokens import count_tokens

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x1c\x85\xa0 　▁",
    *"a'é😀漢1.",
    "'s",
    "the",
    "à",
    "<|endoftext|>",
]


def count_reference_tokens(path: Path, texts: list[str]) -> list[int]:
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    tokenizer = Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_full_text_tokenization(spark, name):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(1500)
    ]
    texts += [
        None,
        "",
        "x" * 20_000,
        generate_text(rng, 30_000),
        *["the same"] * 3,
        None,
    ]
    path = Path(os.environ["TOKENIZER_DIR"], name)
    non_null_texts = [text or "" for text in texts]
    counts_df = count_tokens(
        make_texts_df(spark, texts).coalesce(2), path, batch_bytes=10_000
    )
    byte_counts = [len(text.encode()) for text in non_null_texts]
    expected = list(
        zip(byte_counts, count_reference_tokens(path, non_null_texts), strict=True)
    )
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == expected


def test_flags_documents_over_token_limit(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected_counts = count_reference_tokens(
        path, collect_by_doc_id(read_documents(spark, data_dir), "text")
    )
    actual = collect_by_doc_id(token_counts(spark, data_dir), "n_tokens", "over_limit")
    assert actual == [(count, count > 1024) for count in expected_counts]
