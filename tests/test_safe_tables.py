"""Tables for handing out, against plain versions and expected SQL."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from masquerade.jobs import oracle_sql as sql
from masquerade.jobs import safe_tables
from masquerade.operators.adaptive_groups import in_adaptive_groups
from masquerade.operators.hidden_cells import cells_to_hide
from masquerade.operators.noise import whole_noise
from tests.oracle import compare, duckdb_rows


def test_capped_counts_match_expected_sql(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        compare(safe_tables.capped_visit_counts(spark, folder), sql.CAPPED_VISIT_COUNTS_SQL, folder)


def test_noisy_counts_stay_near_the_capped_ones_and_change_with_each_run(spark, data_dir):
    true = {(r.site_code, r.month): r.visits for r in safe_tables.capped_visit_counts(spark, data_dir).collect()}
    runs = [{(r.site_code, r.month): r.noisy_visits - true[r.site_code, r.month] for r in safe_tables.noisy_visit_counts(spark, data_dir).collect()} for _ in "ab"]
    assert runs[0].keys() == true.keys() and runs[0] != runs[1]
    noise = np.array(list(runs[0].values()))
    q = math.exp(-1 / 8)
    assert abs(noise.mean()) < 0.5 and abs(noise).mean() == pytest.approx(2 * q / (1 - q * q), rel=0.05) and abs(noise).max() <= 200


def test_noise_has_the_stated_distribution_and_repeats_for_a_secret(spark):
    rows = spark.range(100_000)
    drawn = [Counter(r[0] for r in rows.select(whole_noise(2.0, b"a secret for the test", F.col("id"))).collect()) for _ in "ab"]
    assert drawn[0] == drawn[1]
    q = math.exp(-0.5)
    for k in range(-6, 7):
        share = (1 - q) / (1 + q) * q ** abs(k)
        assert drawn[0][k] / 100_000 == pytest.approx(share, abs=5 * math.sqrt(share / 100_000))


def rank(value):
    """Null is lowest, NaN highest."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def plain_groups(people, fewest):
    """Final groups by trying every cut of every column, people as (id, values...)."""
    options = []
    for column in range(1, len(people[0])) if people else []:
        values = sorted({rank(p[column]) for p in people})
        for v in values:
            below = sum(rank(p[column]) <= v for p in people)
            if below >= fewest and len(people) - below >= fewest:
                options.append((-len(values), column, abs(2 * below - len(people)), v))
    if not options:
        return [people] if len(people) >= fewest else []
    _, column, _, v = min(options)
    parts = [[p for p in people if (rank(p[column]) <= v) == low] for low in (True, False)]
    return plain_groups(parts[0], fewest) + plain_groups(parts[1], fewest)


def expected_ranges(people, fewest=5):
    found = Counter()
    for group in plain_groups(people, fewest):
        ends = [f((p[c] for p in group), key=rank) for c in range(1, len(group[0])) for f in (min, max)]
        found.update((p[0], len(group), *map(str, ends)) for p in group)
    return found


@pytest.mark.parametrize("in_task", [100_000, 40, 1])
def test_adaptive_groups_equal_plain_ones(spark, in_task):
    pick = random.Random(in_task)
    ages, heights = [None, 1, 2, 3, 40, 41], [None, math.nan, math.inf, 0.0, 1.5, 1.75, 180.0]
    days = [None, *(dt.date(1990, 1, 1) + dt.timedelta(k) for k in range(60))]
    people = [(i, pick.choice(ages), pick.choice(heights), pick.choice(days)) for i in range(300)]
    people += [(300 + i, 2, 1.5, days[1]) for i in range(60)]
    rows = spark.createDataFrame(people, "person_id long, age int, height float, dob date")
    for table, size in ((people, 360), (people[:7], 7), (people[:4], 4), ([], 0)):
        found = in_adaptive_groups(rows.where(F.col("person_id") < size), ["age", "height", "dob"], in_task=in_task).drop("age", "height", "dob")
        assert Counter((r[0], r[1], *map(str, r[2:])) for r in found.collect()) == expected_ranges(table)


def test_persons_in_adaptive_groups_equal_plain_ones(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        people = spark.read.parquet(f"{folder}/persons.parquet").select("person_id", "age", "height", "dob")
        people = list({r.person_id: tuple(r) for r in people.collect()}.values())
        found = safe_tables.persons_in_adaptive_groups(spark, folder).collect()
        assert Counter((r[0], r[1], *map(str, r[2:])) for r in found) == expected_ranges(people)


def can_be_worked_out(hidden, cells):
    """Hidden cells whose numbers are fixed by the equations of all totals, by linear algebra."""
    hidden, equations = sorted(hidden, key=repr), defaultdict(list)
    for i, (row, column) in enumerate(hidden):
        equations["row", row].append((i, -1 if column is None else 1))
        equations["column", column].append((i, -1 if row is None else 1))
    matrix = np.zeros((len(equations), len(hidden)))
    for line, entries in zip(matrix, equations.values()):
        for i, sign in entries:
            line[i] = sign
    full = np.linalg.matrix_rank(matrix) if hidden else 0
    return {cell for i, cell in enumerate(hidden) if np.linalg.matrix_rank(np.vstack([matrix, np.eye(len(hidden))[i]])) == full}


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.tuples(st.integers(0, 5), st.integers(0, 4)), st.integers(1, 30), min_size=1))
def test_small_cells_stay_hidden_and_no_other_is_hidden_in_vain(counts):
    cells = Counter()
    for (row, column), count in counts.items():
        for cell in ((row, column), (row, None), (None, column), (None, None)):
            cells[cell] += count
    few = {cell for cell, count in cells.items() if count < 5}
    hidden = cells_to_hide(few, {cell: float(count) for cell, count in cells.items()})
    assert few <= hidden <= set(cells) and not can_be_worked_out(hidden, cells) & few
    assert all(can_be_worked_out(hidden - {cell}, cells) & few for cell in hidden - few)


def test_charge_table_hides_small_cells_only_with_cause(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        expected = {(r[0], r[1]): r[2:] for r in duckdb_rows(sql.CHARGES_WITH_TOTALS_SQL, folder)[1]}
        found = safe_tables.charges_with_hidden_cells(spark, folder).collect()
        assert {(r.site_code, r.year) for r in found} == set(expected) and len(found) == len(expected)
        for r in found:
            few, visits, charge = expected[r.site_code, r.year]
            assert r.few == few and (r.hidden or not few)
            assert (r.visits, r.charge) == ((None, None) if r.hidden else (visits, pytest.approx(charge, abs=1e-6)))
