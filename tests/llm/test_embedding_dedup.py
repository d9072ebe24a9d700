"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter
from itertools import combinations
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.llm.embedding_dedup import embedding_duplicates
from riskloom.llm.queries import embedding_groups
from riskloom.llm.sql_definitions import load_corpus_sql
from riskloom.operators.frames import create_small_df
from tests.llm.support import reference_connected_components
from tests.support import assert_same_rows, assert_same_table, run_sql

SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 12,
    [nan] * 12,
    [inf, *[1.0] * 11],
    [None, *[1.0] * 11],
]


@pytest.fixture(scope="module")
def usable():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(25, 12)) * np.linspace(3, 0.5, 12)
    vectors = (
        centroids[rng.integers(25, size=260)] + 0.45 * rng.normal(size=(260, 12))
    ).tolist()
    vectors += [vectors[0]] * 40 + [
        [3 * x for x in vectors[1]],
        [1.0, 2.0],
        [1.0, 2.1],
        [1.0, 2.2],
        [1.0],
    ]
    return [
        (vec_id, vector, min(vec_id % 4, 1)) for vec_id, vector in enumerate(vectors)
    ]


def test_degrees_and_components_match_brute_force(spark, usable):
    valid_rows = [*usable, usable[5]]
    invalid_rows = [
        (900 + i, vector, 1) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]
    invalid_rows += [
        (950, usable[0][1], None),
        (951, usable[0][1], None),
        (None, usable[0][1], 1),
    ]
    extreme_rows = [(960, [1e200, 1e200, 0.0], 7), (961, [1e-200, 1e-200, 0.0], 7)]
    df = create_small_df(
        spark, valid_rows + invalid_rows + extreme_rows, SCHEMA
    ).selectExpr("*", "1 AS digest", "2 AS tile", "3 AS kept")

    pairs = [
        (i, j)
        for (i, (_, a, label_a)), (j, (_, b, label_b)) in combinations(
            enumerate(valid_rows), 2
        )
        if (label_a, len(a)) == (label_b, len(b))
        and np.dot(a, b) >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b)
    ]
    degrees = Counter(i for pair in pairs for i in pair)
    ids = [row[0] for row in valid_rows]
    components = reference_connected_components(
        ids, [(ids[i], ids[j]) for i, j in pairs]
    )
    expected = [
        (vec_id, degrees[i], components[vec_id], components[vec_id] == vec_id)
        for i, vec_id in enumerate(ids)
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows] + [
        (960, 1, 960, True),
        (961, 1, 960, False),
    ]
    assert_same_rows(embedding_duplicates(df, tile_size=20).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(create_small_df(spark, [], SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, usable, tiny_dir, tmp_path):
    rows = usable + [
        (900 + i, vector, 1) for i, vector in enumerate(INVALID_EMBEDDINGS)
    ]
    df = create_small_df(spark, rows, SCHEMA.replace("double", "float"))
    pq.write_table(df.toArrow(), tmp_path / "embeddings.parquet")
    for name in ("documents.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{tiny_dir}/{name}")
    assert_same_table(
        embedding_groups(spark, str(tmp_path)),
        run_sql(str(tmp_path), load_corpus_sql("embedding_groups")),
    )
