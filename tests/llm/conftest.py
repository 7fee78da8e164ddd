import pytest
from tokenizers import Tokenizer

from dwell.llm.tokens import tokenizer_path

# made-up texts that strain the readers: null, empty, blank, repeated, long, odd white space and marks
ODD_TEXTS = [
    None, "", " ", "word", "same text twice, here", "same text twice, here", "\t a\r\nb\x0bc  d\u0085e \x1cf",
    "It's 12.5 a.b,c...d ,, Ünïcode ́x <|endoftext|>", "x" * 30_000, "one two three " * 3_000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, text, "kept" if i % 2 else None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


@pytest.fixture(scope="session")
def token_ids():
    encode = Tokenizer.from_file(tokenizer_path()).encode
    return lambda text: encode(text or "", add_special_tokens=False).ids
