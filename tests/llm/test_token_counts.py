import os
import random
from base64 import b64decode
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_rows
from wreckon.llm.queries import token_count_report
from wreckon.llm.token_counts import count_tokens

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(path: str, texts: list) -> list[int]:
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("table_size", [0, 1000])
def test_counts_match_reference_regardless_of_lookup_table_size(
    spark, name, table_size
):
    rng = random.Random(0)
    parts = [*" \n\t\r\v\f\x1c\x85  　́'sAΣİé9.", "  ", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "<|ENDOFTEXT|> x<|startoftext|>y",
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), tokenizer_file(name), table_size
    )
    assert [row.n_tokens for row in collect_by_id(counts_df)] == reference_token_counts(
        tokenizer_file(name), texts
    )


def make_edge_case_texts() -> list:
    rng = random.Random(1)
    parts = [*"  \n\t\r\v\x85\xa0\u3000▁';sAé9.東", "  ", "the", "<s>", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    return [*texts, *EDGE_CASE_TEXTS, " ", " " * 100, generate_text(1, 30_000)]


def test_sentencepiece_counts_match_reference(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    texts = make_edge_case_texts()
    tokenizer = SentencePieceProcessor(model_file=path)
    rows = collect_by_id(count_tokens(make_documents(spark, texts), path))
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(text or "")) for text in texts
    ]


def test_tiktoken_counts_match_reference(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = make_edge_case_texts()
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    tokenizer = Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = collect_by_id(
        count_tokens(make_documents(spark, texts), path, split_pattern=SPLIT_PATTERN)
    )
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(text or "")) for text in texts
    ]


@pytest.mark.parametrize("name", ["vocabulary.txt", "byte_bpe_multi_50k.tiktoken"])
def test_rejects_unknown_format_and_tiktoken_without_split_pattern(spark, name):
    with pytest.raises(ValueError, match="tiktoken"):
        count_tokens(make_documents(spark, ["a"]), tokenizer_file(name))


def test_rejects_tokenizer_that_merges_across_word_boundaries(spark, tmp_path):
    path = str(tmp_path / "joining.json")
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).save(path)
    with pytest.raises(ValueError, match="independently"):
        count_tokens(make_documents(spark, ["e e"]), path)


def test_report_matches_reference(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    counts = reference_token_counts(tokenizer_file(), [doc["text"] for doc in docs])
    assert collect_rows(token_count_report(spark, sample_dir)) == [
        (doc["doc_id"], len((doc["text"] or "").encode()), n, n > 2048)
        for doc, n in zip(docs, counts)
    ]
