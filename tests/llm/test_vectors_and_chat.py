"""Vector near-duplicates against brute force, and preference formatting."""

import numpy as np

from lakeline.llm import preference, vector_dedup
from lakeline.llm.components import connected_components


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in (0, 0.1, 0.2, 0.3)] + [centres[0] + rng.normal(size=16) * 0.01 for _ in range(80)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(500, rows[0][1]), (500, rows[0][1]), (501, None), (502, []), (503, [0.0] * 16), (504, [float("nan")] * 16), (505, [None] * 16), (506, [1.0, 2.0]), (None, [5.0, -1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, component_id string").repartition(4)
    whole = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([v / np.linalg.norm(v) for _, v in whole])
    linked = units @ units.T >= 0.95
    label = np.arange(len(whole))
    for _ in whole:
        label = np.array([label[row].min() for row in linked])
    lowest = {g: min(whole[i][0] for i in np.flatnonzero(label == g)) for g in set(label.tolist())}
    want = sorted((i, int(n) - 1, lowest[g]) for (i, _), n, g in zip(whole, linked.sum(axis=1), label.tolist()))
    got = vector_dedup.near_duplicates(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id is not None and r.vec_id <= 500) == want
    assert sorted((r.vec_id, r.n_links, r.kept) for r in got if (r.vec_id or 0) > 500) == [(i, 0, True) for i in range(501, 507)]
    assert len(got) == len(rows) and vector_dedup.near_duplicates(table.limit(0)).count() == 0


def test_dense_groups_joined_by_few_links_are_one(spark):
    # Two dense groups, larger than a block, with one link between rows that have many nearer neighbours.
    rng = np.random.default_rng(4)
    reach, size = np.arccos(0.95), 1_500
    angles = np.concatenate([rng.uniform(-0.1, -0.01, size), rng.uniform(reach + 0.01, reach + 0.1, size), [0, reach - 1e-4]])
    vectors = np.column_stack([np.cos(angles), np.sin(angles), rng.normal(size=(2 * size + 2, 14)) * 0.01])
    vectors[-2:, 2:] = 0
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    assert linked[:size, size:2 * size].sum() == 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicates(table).collect()}
    assert got == {i: (int(n) - 1, 0) for i, n in enumerate(linked.sum(axis=1))}


def test_audit_notices_missed_small_groups_beside_a_large_one(spark):
    rng = np.random.default_rng(2)
    ends = np.repeat(rng.normal(size=(101, 16)), [600] + [2] * 100, axis=0) + rng.normal(size=(800, 16)) * 0.001
    classes = spark.createDataFrame([(i, 16, v.tolist()) for i, v in enumerate(ends)], "key long, size int, vector array<double>")
    planted = vector_dedup._planted(classes, 0.95, 1_000)
    copies = planted.collect()
    units, turned = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (ends, np.array([r.vector for r in copies])))
    cosine = turned @ units.T
    assert len(copies) == 800 and all(0.95 <= row[r.of] < 0.951 for row, r in zip(cosine, copies))
    linked = [(r.key, int(i), 0.95) for row, r in zip(cosine, copies) for i in np.flatnonzero(row >= 0.95)]
    for found, low, high in ((linked, 1, 1), ([x for x in linked if x[1] < 600], 0, 0.1)):
        graph = spark.createDataFrame(found, "a long, b long, cosine double")
        assert low <= vector_dedup._recall(graph, planted, 0.95, 16) <= high


def test_components_of_long_paths_and_stars(spark):
    rng = np.random.default_rng(5)
    path = rng.permutation(3_000)  # one long path, a star, and pairs
    links = [*zip(path[:-1], path[1:]), *((5_000, 5_000 + i) for i in range(1, 2_000)), *((i + 1, i) for i in range(9_000, 9_400, 2)), (7_500, 7_500)]
    table = spark.createDataFrame([(int(a), int(b)) for a, b in links] * 2 + [(None, 1)], "a long, b long").repartition(16)
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == {i: 0 for i in range(3_000)} | {i: 5_000 for i in range(5_000, 7_000)} | {i: i - i % 2 for i in range(9_000, 9_400)}


def test_preference_pairs_share_their_first_turns(spark):
    # Conversations made up for the test.
    rows = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello <|im_end|>"), (1, "chosen", 2, "user", "bye"),
            (1, "rejected", 0, "user", "hi"), (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "go away"),
            (2, "chosen", 0, "user", None), (2, "rejected", 0, "user", None), (3, "chosen", 0, None, "x"), (4, "other", 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    got = {r.pair_id: r for r in preference.format_pairs(turns).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].shared_turns, got[1].prompt) == (1, "<|im_start|>user\nhi<|im_end|>\n")
    assert [tuple(s) for s in got[1].rejected] == [("<|im_start|>assistant\n", False), ("go away<|im_end|>\n", True)]
    assert [tuple(s) for s in got[1].chosen][1:] == [("hello < |im_end|><|im_end|>\n", True), ("<|im_start|>user\n", False), ("bye<|im_end|>\n", False)]
    assert (got[2].chosen, got[2].rejected, got[2].prompt) == ([], [], "<|im_start|>user\n<|im_end|>\n")
    assert got[3].prompt == "" and got[3].rejected == [] and len(got[3].chosen) == 2
    assert preference.format_pairs(turns.limit(0)).count() == 0
