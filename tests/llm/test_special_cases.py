"""Cases that operators once missed: rare forms of text, short test items, labels without texts."""

import base64
import os
import random

import pytest
from tokenizers import Tokenizer

from shelfcast.llm import benchmark_leaks, secrets, tokens, toxicity


def test_ids_are_those_of_the_tokenizer_as_it_comes(spark):
    path = tokens.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = [f"a {s} b" for s in special] + [f"x{s}Y.{s}" for s in special] + ["A plain, short text.", "<|x|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["ids"] for r in tokens.tokenized_pieces(docs, path, with_ids=True).collect()}
    assert special and os.path.isfile(path)
    assert [got[i] for i in range(len(texts))] == [tokenizer.encode(t, add_special_tokens=False).ids + [tokens.END_ID] for t in texts]


def test_items_of_any_size_are_found_in_a_long_text(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([5, 6, 7, 8, 9, 11, 12, 13, 20] * 20)]
    docs = [(i, " ".join([*(word() for _ in range(300)), text, *(word() for _ in range(300))])) for i, text in items]
    docs += [(1000 + i, " ".join(text.split()[:4])) for i, text in items]
    got = benchmark_leaks.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(i, i) for i, _ in items}


def test_encrypted_private_keys_are_found():
    # Made up for the test: the frame of an encrypted key around bytes that encrypt nothing.
    part = lambda tag, body: bytes([tag, len(body)]) + body
    cipher = part(0x30, bytes.fromhex("06092a864886f70d01050d") + part(0x30, b""))
    body = base64.b64encode(part(0x30, cipher + part(4, bytes(range(64))))).decode()
    text = f"-----BEGIN ENCRYPTED PRIVATE KEY-----\n{body}\n-----END ENCRYPTED PRIVATE KEY-----"
    assert ("private_key", 0, len(text)) in secrets.find_secrets(text)
    digest = part(0x30, part(0x30, bytes.fromhex("0609608648016503040201") + b"\x05\0") + part(4, bytes(32)))
    assert not secrets.is_private_key(digest)  # a signed digest has the same frame


def test_a_label_without_usable_texts_stops_the_training(spark):
    docs = spark.createDataFrame([(1, "fine"), (2, "bad " * 2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    with pytest.raises(ValueError, match="both need documents"):
        toxicity.trained_network(docs, labels)
    assert toxicity.trained_network(docs, labels.limit(0)) is None
