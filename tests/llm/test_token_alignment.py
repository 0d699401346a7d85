"""Token groups and link counts against a plain walk over bytes."""

from __future__ import annotations

import hashlib
import io
import os
import random
from collections import Counter

import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from activitylake.llm import token_alignment
from activitylake.llm.token_alignment import TokenAlignment, TokenizerPair

# Made-up texts: other scripts, control characters, names of special tokens and a sign that one tokenizer can't give back.
TEXTS = ["Hello there, hello world", "été <|endoftext|> </s> 東京\n\n\tx", "a▁b", "", None, " ", "x" * 300, "é 🙂 hello world 123456", "hello there"]


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    return TokenizerPair.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def _spans(ids, names):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(names[i]), i))
        at = out[-1][1]
    return out


def _expected(texts, pair):
    """Ids, groups and links of each text, by comparing every token with every other."""
    out = []
    for a, b in pair.encode(texts):
        a, b = _spans(a, pair.token_bytes[0]), _spans(b, pair.token_bytes[1])
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [[[t[2] for t in side if low < t[1] <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts, strict=False)]
        out.append((len(a), len(b), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), links))
    return out


@pytest.mark.parametrize("frequent", [1 << 20, 12, 0])
def test_groups_and_links_match_all_pairs(spark, pair, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rng = random.Random(1)
    texts = [*TEXTS, *(" ".join(rng.choice("hello there wörld unlikely tokenization 12 ...".split()) for _ in range(60)) for _ in range(20))]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, "no id")], "doc_id long, text string").withColumn("a", F.lit("clash"))
    want = _expected([*texts, texts[0], "no id"], pair)
    counts = Counter(link for *_, links in want for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    ids = [*range(len(texts)), 0, None]
    expected = Counter(
        (i, n_a, n_b, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (n_a, n_b, groups, links) in zip(ids, want, strict=True)
    )
    alignment = TokenAlignment(docs, pair)
    assert Counter(tuple(r) for r in alignment.groups().collect()) == Counter((x[0], x[3]) for x in expected.elements())
    found = Counter(tuple(r) for r in alignment.figures().collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == Counter((i, n_a, n_b, groups.count(";") + (n_a > 0), *links, digest(groups)) for i, n_a, n_b, groups, *links in expected.elements())


def test_ids_are_those_of_the_vocabulary_file(pair, sf_small):
    plain = Tokenizer.from_str(pair.byte_level)
    plain.encode_special_tokens = True
    rng = random.Random(2)
    texts = [*filter(None, TEXTS), *pd.read_parquet(f"{sf_small}/documents.parquet")["text"]]
    texts += ["".join(rng.choice(["a", "it's", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "é", "12", "_", "...", "\xa0"]) for _ in range(30)) for _ in range(300)]
    assert [pair.encoders[0].encode_ordinary(f" {t}") for t in texts] == [plain.encode(f" {t}", add_special_tokens=False).ids for t in texts]
    assert [not a for a, _ in pair.encode(TEXTS)] == [False, False, True, True, True, False, False, False, False]


def _encoded_whole(texts, pair):
    """Ids of both tokenizers for each text as a whole."""
    for text in texts:
        a, b = (pair.encoders[0].encode_ordinary(f" {text}"), pair.encoders[1].encode(text)) if text else ([], [])
        whole = f" {text}".encode()
        same = all(b"".join(map(names.__getitem__, ids)) == whole for names, ids in zip(pair.token_bytes, (a, b), strict=True))
        yield (a, b) if same else ([], [])


def test_words_are_encoded_as_in_their_texts(pair):
    rng = random.Random(3)
    parts = ["a", "it's", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "é", "12", "...", "\u0301", "東京", "</s>"]
    texts = [*TEXTS, *("".join(rng.choice([*parts, "▁"] if i % 9 == 0 else parts) for _ in range(rng.randint(0, 30))) for i in range(2000))]
    assert [*pair.encode(texts)] == [*_encoded_whole(texts, pair)]


def test_texts_stay_whole_if_pieces_join_words(pair):
    model = io.BytesIO()
    options = {"vocab_size": 300, "model_type": "bpe", "byte_fallback": True, "split_by_whitespace": False, "normalization_rule_name": "identity"}
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=iter(["one of the many", "out of the way"] * 50), model_writer=model, minloglevel=2, **options)
    joined = TokenizerPair(pair.byte_level, model.getvalue())
    texts = ["one of the many", "", "out of the way of the one"]
    assert (joined.joins_words, pair.joins_words) == (True, False)
    assert [*joined.encode(texts)] == [*_encoded_whole(texts, joined)]


def test_repeated_words_are_encoded_once(pair):
    class Watched:
        seen = 0

        def __getattr__(self, name):
            return getattr(pair.encoders[1], name)

        def encode(self, texts, **options):
            self.seen += len("".join(texts))
            return pair.encoders[1].encode(texts, **options)

    watched = TokenizerPair(pair.byte_level, pair.piece_model)
    watched.encoders = pair.encoders[0], Watched()
    texts = ["hello there world " * 100 + "end"] * 3
    assert [*watched.encode(texts)] == [*_encoded_whole(texts, pair)]
    assert watched.encoders[1].seen == len("hellothereworldend")


def test_no_texts(spark, pair):
    assert TokenAlignment(spark.createDataFrame([], "doc_id long, text string"), pair).figures().count() == 0
