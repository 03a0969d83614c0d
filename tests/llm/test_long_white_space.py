"""Byte-level encoding of texts with very long white space."""

import os

import pytest
from tokenizers import Tokenizer

from tesoro.llm.packing import byte_level_encoding, encode_text

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize(
    "text",
    [" " * 2_000_000 + "a", "\n" * 2_000_000 + "a", "\t" * 2_000_000 + "a", "a" + " \n" * 80_000, " " * 150_000 + "<|endoftext|>" + "　" * 120_000 + "é  b"],
    ids=["spaces", "line breaks", "tabs", "at the end", "before a special token"],
)
def test_ids_are_those_of_the_library(text):
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoding = byte_level_encoding(file.read())
    assert encode_text(encoding, text, special=True) == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    assert encode_text(encoding, text) == library.encode(text, add_special_tokens=False).ids
