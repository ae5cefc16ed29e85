"""Every operator on empty tables and on tables with further columns named like its own."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import benchmark_leaks, chat, hidden_markov, language_model, merkle, near_text, near_vectors, packing, page_text, secrets, toxicity, url_lists, whitening

# Names that operators return or use on the way.
TAKEN = "id ids n n_links n_shingles n_turns component_id kept score length start offset piece sequence_id block member key hash run spans text_2 host line role_2 item_id source target valid_from valid_to perplexity".split()

WORDS = "one two three four five six seven eight nine ten eleven twelve"
DAY = dt.datetime(2024, 1, 5)
TABLES = {
    # The password is made up for the test.
    "docs": ("doc_id long, text string, lang string", [(1, WORDS, "en"), (2, WORDS, "en"), (3, None, None), (4, "password=hunter2hunter2", "en")]),
    "items": ("item_id long, text string", [(1, WORDS), (2, None)]),
    "trusted": ("doc_id long", [(1,), (2,)]),
    "vectors": ("vec_id long, embedding array<double>", [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None)]),
    "pages": ("page_id long, url string, html string", [(1, "http://h.example/a", "<article><p>Text</article>"), (2, None, None)]),
    "turns": ("conv_id long, turn long, role string, text string", [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", None)]),
    "captures": ("page_id long, url string, fetched_at timestamp", [(1, "http://bad.example/", DAY), (2, None, None)]),
    "changes": ("pattern string, changed_at timestamp, listed boolean", [("bad.example", DAY, True)]),
}
OPERATORS = {
    "hidden_markov": (hidden_markov.scored_documents, "docs"),
    "leaks": (benchmark_leaks.leaked_items, "docs", "items"),
    "chat": (chat.rendered_conversations, "turns"),
    "quality": (language_model.judged_documents, "docs", "trusted"),
    "merkle": (lambda docs: merkle.proven_documents(docs.withColumn("source", F.col("lang")), fields=("doc_id", "text")), "docs"),
    "near_text": (near_text.near_duplicates, "docs"),
    "near_vectors": (near_vectors.near_duplicate_vectors, "vectors"),
    "packing": (packing.packed_documents, "docs"),
    "pages": (page_text.main_text, "pages"),
    "secrets": (secrets.secret_spans, "docs"),
    "toxicity": (lambda docs: toxicity.toxicity_scores(docs, None), "docs"),
    "whitening": (lambda vectors: whitening.whitened_vectors(vectors).withColumn("whitened", F.abs("whitened")), "vectors"),
    "url_lists": (url_lists.filtered_captures, "captures", "changes"),
}


def frame(spark, name, empty=False, further=False):
    schema, rows = TABLES[name]
    df = spark.createDataFrame([] if empty else rows, schema)
    return df.select("*", *[F.lit("x").alias(c) for c in TAKEN if c not in df.columns]) if further else df


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_no_rows(spark, name):
    operator, *tables = OPERATORS[name]
    assert operator(*[frame(spark, t, empty=True) for t in tables]).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_further_columns_change_nothing(spark, name):
    operator, *tables = OPERATORS[name]
    plain = operator(*[frame(spark, t) for t in tables])
    crowded = operator(*[frame(spark, t, further=True) for t in tables])
    wanted, got = (sorted(map(repr, df.select(plain.columns).collect())) for df in (plain, crowded))
    assert got == wanted and wanted
