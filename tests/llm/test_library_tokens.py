import os

import pytest

from claimspark.llm.library_tokens import LibraryTokenizer

# Made-up texts: endings after an apostrophe, marks that join letters, other scripts, odd white space, special strings.
TEXTS = [
    "It's HERS, they'LL say: 'sun' ''s x'd 'Tis", "Größe² 3½ ª1º µm\xa0×\x85÷", "“It’s” H̱Á ΣΟΦΟΣ, İX ≮ ſ'ſ",
    "a\tb\x1cc\r\n\nd e", "한글, 日本. word", "x<|endoftext|>'s <|startoftext|", "...'s ,'re #$%&* don't.", " \n ", "",
]


@pytest.fixture
def tokenizer(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), "rb") as file:
        return LibraryTokenizer(file.read())


def test_ids_are_those_of_the_library(tokenizer):
    characters = [chr(i) for i in range(256)]
    pairs = ["x".join(a + b for b in characters) for a in characters]
    for text in [*TEXTS, *pairs, " ".join(TEXTS)]:
        assert tokenizer.encode(text).tolist() == tokenizer._json.encode(text, add_special_tokens=False).ids, text


def test_a_word_is_encoded_once_whatever_its_case_and_punctuation(tokenizer):
    tokenizer.encode("Claim claim, CLAIM! (claim) claim.")
    assert sorted(tokenizer._words) == ["!", "(", ")", ",", ".", "claim"]
