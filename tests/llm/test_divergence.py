import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import create_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_edge_case_corpus
from tillwise.llm import jobs
from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.divergence import source_divergence
from tillwise.llm.pattern_tree import build_tree


def create_corpus_df(spark, rows):
    docs = create_df(
        spark, "doc_id long, text string, lang string, source string", rows
    ).repartition(3)
    return docs.withColumns(
        {
            name: lit(name)
            for name in ("term", "count", "group", "share", "value", "rank")
        }
    )


def brute_force_divergence(rows, min_documents, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xFF]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(counts, vocab):
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, sources in term_counts.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        baseline, source_dists = smoothed_distribution(
            sum(sources.values(), Counter()), vocab
        ), {s: smoothed_distribution(sources[s], vocab) for s in sources}
        for source, p in source_dists.items():
            other_dists = {
                other.encode(): q
                for other, q in source_dists.items()
                if other != source
            }
            pairs = {
                other: sum(term_divergence(p[term], q[term]) for term in vocab)
                for other, q in other_dists.items()
            }
            overrepresented = [
                term
                for term in vocab
                if sources[source][term] and p[term] > baseline[term]
            ]
            terms = {
                term: term_divergence(p[term], baseline[term])
                for term in overrepresented
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted((-value, item) for item, value in values.items())[
                    :limit
                ]
                for rank, (value, item) in enumerate(ranked, 1):
                    yield lang, source, part, item.decode(), -value, rank


def generate_synthetic_rows():
    rng = random.Random(2)
    sources = [None, "", "big", "big", "big", "é", "Z", "😀", "￮"]
    rows = [
        (*document, rng.choice(["en", "de", None, ""]), rng.choice(sources))
        for document in generate_edge_case_corpus()
    ]
    rows += [
        (5_000, "123", "en", "mute"),
        (5_001, "a", "rare", "x"),
        (5_002, "b", "rare", "y"),
    ]
    rows += [(6_000 + n, "Tie tiE même 😀 ￮", "twins", "abc"[n % 3]) for n in range(12)]
    rows += [(7_000 + n, "only one source", "lonely", "x") for n in range(12)]
    return rows + rows[:5]


@pytest.mark.parametrize(("min_documents", "top_terms"), [(10, 10), (2, 3)])
def test_divergence_matches_brute_force(spark, min_documents, top_terms):
    rows = generate_synthetic_rows()
    audit = source_divergence(
        create_corpus_df(spark, [*rows, (None, "no id", "en", "nobody")]),
        min_documents,
        top_terms,
    )
    assert_rows_equal(audit, brute_force_divergence(rows, min_documents, top_terms))


@pytest.mark.usefixtures("sliced_hot_keys")
def test_handles_many_sources_with_a_hot_key(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcde", k=3)) for _ in range(60)]
    rows = [
        (n, " ".join(rng.sample(words, 4)), "en", "hot" if n % 3 == 0 else f"s{n % 70}")
        for n in range(600)
    ]
    assert_rows_equal(
        source_divergence(create_corpus_df(spark, rows)),
        brute_force_divergence(rows, 10, 10),
    )


def test_job_matches_reference_sql(spark, sample_dir):
    database = duckdb.connect()
    database.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = database.sql(jobs.read_reference_sql("source_divergence_audit"))
    audit = jobs.source_divergence_audit(spark, sample_dir)
    assert audit.columns == expected.columns and dict(audit.dtypes)["rank"] == "int"
    assert_rows_equal(audit, expected.fetchall())


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(create_corpus_df(spark, [])).collect() == []


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=5), min_size=1, max_size=12
    )
)
def test_tree_has_one_node_per_prefix_and_correct_pair_weights(paths):
    paths = sorted(paths)
    weights = np.arange(1, len(paths) + 1)
    tree = build_tree(
        np.concatenate(paths)[:, None],
        lengths_to_offsets(np.array(list(map(len, paths)))),
        weights,
    )
    assert len(tree.items) == len(
        {tuple(path[:end]) for path in paths for end in range(1, len(path) + 1)}
    )

    actual, expected = Counter(), Counter()
    for nodes, ancestors in tree.ancestry():
        for node, ancestor in zip(nodes, ancestors, strict=True):
            actual[tree.items[ancestor, 0], tree.items[node, 0]] += tree.weights[node]
    for path, weight in zip(paths, weights, strict=True):
        for pair in combinations(path, 2):
            expected[pair] += weight
    assert actual == expected
