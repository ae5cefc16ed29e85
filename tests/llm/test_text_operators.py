"""Operators on whole documents against plain versions on rows made up for the tests."""

import base64
import json
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import benchmark_leaks, language_model, near_text, packing, secrets, tokens, toxicity

DOCS = "doc_id long, text string, lang string, other string"


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", low) if w]


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def sentence(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa lam mu nu xi omi pi rho sig tau".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs():
    """Copies, near copies at many distances, nulls, empty, short and long texts."""
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "One two", "one two", "é x y z w v", sentence(rng, 30_000)]
    for _ in range(6):
        base = sentence(rng, 120).split()
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(10**6))
            texts.append("  ".join(copy).upper() if edits == 1 else " ".join(copy))
    return [(i * 3 + 1, t, None, "x") for i, t in enumerate(texts)]


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    sets = {d: shingles(t) for d, t, *_ in odd_docs}
    group = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_text.near_duplicates(spark.createDataFrame(odd_docs, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert near_text.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_large_buckets_are_compared_in_parts(spark, odd_docs, monkeypatch):
    docs = spark.createDataFrame(odd_docs, DOCS)
    whole = sorted(near_text.near_duplicates(docs).collect())
    monkeypatch.setattr(near_text, "BLOCK_CLASSES", 2)
    assert sorted(near_text.near_duplicates(docs).collect()) == whole


def test_leaks_match_exact_containment(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, n)) for i, n in enumerate([5, 9, 17, 40, 90, 300])] + [(90, None), (91, ""), (92, "too short")]
    docs = []
    for i, (_, text) in enumerate(items[:6]):
        part = text.split()
        docs.append((10 * i, sentence(rng, 3000) + " " + text + " " + sentence(rng, 2000), "en", None))
        docs.append((10 * i + 1, sentence(rng, 50) + " " + " ".join(part[: len(part) * 9 // 10]), "en", None))
        docs.append((10 * i + 2, sentence(rng, 50) + " " + " ".join(part[: len(part) // 2]), "en", None))
    docs += [(900, None, None, None), (901, "", None, None)]
    expected = {(d, i) for d, t, *_ in docs for i, x in items if len(words(x)) > 4 and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    found = benchmark_leaks.leaked_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 6
    nothing = benchmark_leaks.without_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], "item_id long, text string"))
    assert nothing.count() == len(docs)


def test_packing_keeps_every_token_once(spark, odd_docs):
    docs = spark.createDataFrame(odd_docs, DOCS)
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    places = packing.packed_documents(docs, capacity=256).collect()
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(docs, capacity=256).collect()}
    assert sum(len(s) for s in sequences.values()) == sum(r.length for r in places)
    assert max(map(len, sequences.values())) <= 256 and len(sequences) <= 1.05 * sum(map(len, sequences.values())) / 256 + 1
    for doc_id, text, *_ in odd_docs:
        own = sorted((r for r in places if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = [i for r in own for i in sequences[r.sequence_id][r.offset : r.offset + r.length]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]
    assert packing.packed_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_word_ids_equal_the_tokenizer_on_unusual_text():
    text = "Don't   STOP'll x́é ÀÉîß 3.14 a\x1cb 　中文 ﬁ İstanbul ΣΑΣ it's, <|endoftext|> 👍🏽 naïve; end?!"
    ids = tokens.WordIds(tokens.default_tokenizer())
    assert ids.of(text) == ids.whole(text)


def url64(data):
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def test_secrets_are_confirmed_by_structure(spark):
    # All of these credentials are made up for the test.
    token = ".".join([url64(json.dumps({"alg": "HS256"}).encode()), url64(b'{"sub":"1"}'), "c2ln"])
    key = bytes([0x30, 0x26, 2, 1, 0, 0x30, 5, 6, 3, 43, 101, 112, 4, 26, *range(26)])
    pem = f"-----BEGIN PRIVATE KEY-----\n{base64.b64encode(key).decode()}\n-----END PRIVATE KEY-----"
    hidden = base64.b64encode(b"password=hunter2hunter2").decode()
    assert len(key) == 0x28
    kinds = lambda text: {k for k, *_ in secrets.find_secrets(text)}
    assert kinds(f"see {token}") == {"signed_token"} and not kinds("see " + token.replace("eyJhbGci", "eyJhbGcj"))
    assert "private_key" in kinds(pem) and "private_key" not in kinds(pem.replace("MCYC", "MCcC"))
    assert kinds("x " + key.hex()) == {"hex", "private_key"}
    assert kinds(f"x {hidden}=") == {"encoded_secret"}
    assert secrets.find_secrets("api_key: 'abcdef' é AKIA" + "A" * 16) == [("assign", 0, 16), ("access", 20, 40)]
    assert not kinds("password=short"[:13]) and not kinds("")
    docs = [(1, "my token = abcdef1 ok", "en", None), (2, None, None, None), (3, "", None, None)]
    masked = secrets.masked_secrets(spark.createDataFrame(docs, DOCS)).collect()
    assert [r.text for r in sorted(masked)] == ["my [secret] ok", None, ""]
    assert secrets.secret_spans(spark.createDataFrame(docs, DOCS)).count() == 3


def test_perplexity_separates_noise_and_has_two_equal_ways(spark, monkeypatch):
    rng = random.Random(3)
    docs = [(i, sentence(rng, 60), "en" if i % 2 else None, None) for i in range(60)]
    docs += [(100, "$$%% ##&& ZZ!! " * 20, "en", None), (101, None, "en", None), (102, "", "en", None)]
    frame, trusted = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    first = {r.doc_id: r for r in language_model.judged_documents(frame, trusted).collect()}
    assert all(first[i].kept for i in range(60)) and not any(first[i].kept for i in (100, 101, 102))
    monkeypatch.setattr(language_model, "BROADCAST_RUNS", 0)
    second = {r.doc_id: r for r in language_model.judged_documents(frame, trusted).collect()}
    assert all(first[i].log_perplexity == pytest.approx(second[i].log_perplexity) for i in first if i < 101)


def test_encoded_keys_are_found_in_every_form():
    # This key is made up for the test.
    key = bytes([0x30, 0x26, 2, 1, 0, 0x30, 5, 6, 3, 43, 101, 112, 4, 26, *range(26)])
    body = base64.b64encode(key).decode()
    pem = f"-----BEGIN PRIVATE KEY-----\n{body[:40]}\n{body[40:]}\n-----END PRIVATE KEY-----\n"
    whole = base64.b64encode(pem.encode()).decode()
    for form in (body, json.dumps(pem)[1:-3], whole, key.hex().upper(), pem.encode().hex()):
        for before in ("data=", "see ", '{"key": "'):
            spans = secrets.find_secrets(f"{before}{form} end")
            assert ("private_key", len(before), len(before) + len(form)) in spans, (before, form)
    assert not [k for k, *_ in secrets.find_secrets("x " + key.hex().upper()) if k == "hex"]


def test_short_trusted_texts_do_not_widen_the_limit_of_long_ones(spark):
    rng = random.Random(6)
    noise = lambda n: " ".join("".join(rng.choice("bcdfgjkqvwxyz") for _ in range(6)) for _ in range(n))
    docs = [(i, sentence(rng, 100), "en", None) for i in range(600)]
    docs += [(i, noise(2), "en", None) for i in range(600, 640)]
    # Corrupted texts made up for the test: a third of their words is noise.
    docs += [(i, " ".join(sentence(rng, 2) + " " + noise(1) for _ in range(50)), "en", None) for i in range(1000, 1020)]
    trusted = spark.createDataFrame([(i,) for i in range(640)], "doc_id long")
    kept = {r.doc_id for r in language_model.judged_documents(spark.createDataFrame(docs, DOCS), trusted).where("kept").collect()}
    assert not kept & set(range(1000, 1020)) and len(kept & set(range(640))) > 610


def test_languages_with_little_trusted_text_stay(spark):
    rng = random.Random(7)
    greek = lambda: " ".join("".join(rng.choice("αβγδεζηθικλμνξοπρστυφχψω") for _ in range(5)) for _ in range(60))
    docs = [(i, sentence(rng, 60), "en", None) for i in range(150)] + [(i, greek(), "el", None) for i in range(200, 230)] + [(i, greek(), "grc", None) for i in range(300, 310)]
    trusted = spark.createDataFrame([(i,) for i in (*range(150), 200, 201)], "doc_id long")
    kept = {r.doc_id for r in language_model.judged_documents(spark.createDataFrame(docs, DOCS), trusted).where("kept").collect()}
    assert kept >= {*range(200, 230), *range(300, 310)}


def test_shuffled_words_do_not_read_like_text(spark):
    rng = random.Random(9)
    words = sentence(rng, 60).split()
    after = {w: rng.sample(words, 3) for w in words}

    def text():
        out = [rng.choice(words)]
        while len(out) < 80:
            out.append(rng.choice(after[out[-1]]))
        return out

    # The shuffled texts are made up for the test.
    docs = [(i, " ".join(text()), "en", None) for i in range(300)] + [(i, " ".join(rng.sample(t := text(), len(t))), "en", None) for i in range(1000, 1020)]
    trusted = spark.createDataFrame([(i,) for i in range(300)], "doc_id long")
    kept = {r.doc_id for r in language_model.judged_documents(spark.createDataFrame(docs, DOCS), trusted).where("kept").collect()}
    assert not kept & set(range(1000, 1020)) and len(kept) > 290


def test_probabilities_of_seen_contexts_sum_to_one(spark):
    trusted = language_model.run_counts(spark.createDataFrame([("abracadabra abra cadabra",)], "text string"))
    after = [(language_model.text_runs(["xabr" + chr(c)])[0][4].item(),) for c in range(1, 1 << 12)]
    logs = language_model.run_probabilities(spark.createDataFrame(after, "run long"), trusted).toPandas()["log_p"]
    assert 0.95 < np.exp(logs).sum() <= 1.0001


def test_models_of_two_bodies_of_text_share_one_table(spark):
    bodies = [spark.createDataFrame([(text,)], "text string") for text in ("abracadabra abra cadabra", "barbara barb bar aaaaabbbb")]
    seen = language_model.run_counts(*bodies, spark.createDataFrame([("zzz unseen",)], "text string")).select("run")
    table = lambda *parts: language_model.run_probabilities(seen, language_model.run_counts(*parts)).toPandas().set_index("run").sort_index()
    both, alone = table(*bodies), [table(body)["log_p"] for body in bodies]
    assert len(both) == seen.count() and not np.allclose(*alone)
    assert np.allclose(both["log_p"], alone[0]) and np.allclose(both["log_p1"], alone[1])


def test_toxicity_finds_insults_anywhere_in_long_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BATCHES", 120)
    rng = random.Random(4)
    # The insults are made-up words.
    rows = [(sentence(rng, 80) + (" grumblewort" + rng.choice(["s", "en", "ish"]) if toxic else "") + " " + sentence(rng, 20), toxic) for toxic in (0, 1) for _ in range(150)]
    learnt = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    network = toxicity.trained_network(learnt.select("doc_id", "text"), learnt.select("doc_id", "toxic"))
    docs = [(1, sentence(rng, 3000) + " Grumblewortest, " + sentence(rng, 3000), None, None), (2, sentence(rng, 6000), None, None), (3, None, None, None), (4, "", None, None)]
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark.createDataFrame(docs, DOCS), network).collect()}
    assert scores[1] >= toxicity.TOXIC_SCORE > max(scores[2], scores[3], scores[4])
    assert toxicity.trained_network(learnt.select("doc_id", "text"), learnt.select("doc_id", "toxic").limit(0)) is None
