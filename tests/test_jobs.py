"""Every registered job over the small and the odd test tables, against brute-force results."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import brute
import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wordsnap.plans import metric_jobs as M
from wordsnap.plans import snapshot_jobs as S
from wordsnap.plans import store_jobs as J
from wordsnap.plans import text_jobs as T


def bag(rows):
    return Counter(tuple(r) for r in rows)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def decoded(folder):
    return [(r, *brute.classify(r["json"])) for r in table(folder, "metric_lines")]


def duck(folder, sql, views):
    con = duckdb.connect()
    for v in views:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM '{folder}/{v}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql,views", [
    (T.word_count, T.WORD_COUNT_SQL, ["text_lines"]),
    (T.word_count_per_file, T.WORD_COUNT_PER_FILE_SQL, ["text_lines"]),
    (T.top_words, T.TOP_WORDS_SQL, ["text_lines"]),
    (T.word_count_case_folded, T.WORD_COUNT_CASE_FOLDED_SQL, ["text_lines"]),
    (T.line_frequency, T.LINE_FREQUENCY_SQL, ["text_lines"]),
    (T.collocations, T.COLLOCATIONS_SQL, ["text_lines"]),
    (T.word_count_documents, T.WORD_COUNT_DOCUMENTS_SQL, ["documents"]),
])
def test_text_jobs_match_duckdb(spark, folder, job, sql, views):
    assert bag(job(spark, folder).collect()) == bag(duck(folder, sql, views))


def test_text_jobs_match_brute_force(spark, folder):
    lines = table(folder, "text_lines")
    exact = brute.word_count(r["line"] for r in lines)
    assert dict(T.word_count(spark, folder).collect()) == dict(exact)
    toks = {r.line_id: (r.n_tokens, r.tokens) for r in T.tokenize_lines(spark, folder).collect()}
    assert toks == {r["line_id"]: (len(brute.split_tokens(r["line"])), brute.split_tokens(r["line"])) for r in lines}
    n = sum(exact.values())
    heavy = {w: c for w, c in exact.items() if c >= 0.001 * n}
    got = {r.word: r.est_cnt for r in T.approx_frequent_words(spark, folder).collect()}
    assert set(heavy) <= set(got)
    assert all(exact[w] >= 0.0005 * n and abs(got[w] - exact[w]) <= 0.01 * exact[w] for w in got)
    per_file = defaultdict(set)
    for r in lines:
        for t in brute.split_tokens(r["line"]):
            if t:
                per_file[r["file_name"]].add(t)
    est = {r.file_name: r.est_distinct for r in T.approx_distinct_words_per_file(spark, folder).collect()}
    assert set(est) == set(per_file)
    assert all(abs(est[f] - len(v)) <= 0.05 * len(v) for f, v in per_file.items())


def test_metric_jobs(spark, folder, decoded):
    ok = [(r, rec) for r, reason, rec in decoded if reason is None]
    assert bag(M.decode_metric_records(spark, folder).collect()) == bag(
        (r["rec_id"], r["dt"], *rec.values()) for r, rec in ok)
    errors = defaultdict(lambda: [0, set()])
    for r, reason, _ in decoded:
        if reason:
            errors[(r["dt"], reason)][0] += 1
            errors[(r["dt"], reason)][1].add(r["source_file"])
    assert bag(M.decode_errors_by_reason(spark, folder).collect()) == bag(
        (d, why, n, len(f)) for (d, why), (n, f) in errors.items())
    cur = [rec for r, rec in ok if r["dt"] == "0315"]
    base = [rec for r, rec in ok if r["dt"] == "0308"]
    wide = brute.compare(cur, base)
    assert bag(M.compare_snapshot_lines(spark, folder).collect()) == bag(wide)
    assert bag(M.nested_inner_join(spark, folder).selectExpr("lhs.*", "rhs.*").collect()) == bag(wide)
    assert bag(M.flat_join_on_columns(spark, folder).collect()) == bag(w[:5] + w[6:] for w in wide)
    assert bag(M.union_snapshots(spark, folder).collect()) == bag(tuple(r.values()) for r in cur + base)
    assert bag(M.field_at_position(spark, folder).collect()) == bag((r["order_num"],) for r in cur + base)
    assert bag(M.add_declared_fields(spark, folder).collect()) == bag(tuple(r.values()) + (None,) for r in cur)
    sampled = []
    for w in wide:
        i = brute.sample_index(w[0])
        sampled.append((w[0], i, w[i], f"{i}: {w[i]}"))
    assert bag(M.sample_field_per_row(spark, folder).collect()) == bag(sampled)
    cc, bc = Counter(r["app_id"] for r in cur), Counter(r["app_id"] for r in base)
    expected = [(a, "current_only", n) for a, n in cc.items() if a not in bc] + \
        [(a, "base_only", n) for a, n in bc.items() if a not in cc]
    assert bag(M.unmatched_snapshot_keys(spark, folder).collect()) == bag(expected)


def test_run_jobs(spark, folder, decoded):
    by_day = defaultdict(list)
    for r, reason, rec in decoded:
        if reason is None:
            by_day[r["dt"]].append(rec)
    many = [(run["run_id"],) + w for run in table(folder, "comparison_runs")
            for w in brute.compare(by_day[run["curr_dt"]], by_day[run["base_dt"]])]
    assert bag(M.compare_many_runs(spark, folder).collect()) == bag(many)
    last = {}
    for m in many:
        i = brute.sample_index(m[1])
        key = (m[1], m[1 + i])
        if m[0] not in last or key > last[m[0]][0]:
            last[m[0]] = (key, i, m[1 + i])
    assert bag(M.last_sample_per_run(spark, folder).collect()) == bag(
        (r, i, v, f"{r}# {i}: {v}") for r, (_, i, v) in last.items())


def test_snapshot_and_pair_jobs(spark, folder):
    files = sorted(table(folder, "snapshot_arrays"), key=lambda r: r["doc_id"])
    parsed = {}
    for r in files:
        try:
            v = brute.loads_strict(r["body"])
        except ValueError:
            v = None
        parsed[r["doc_id"]] = v if isinstance(v, list) else None
    first = {}
    for r in files:
        v = parsed[r["doc_id"]]
        if v and isinstance(v[0], dict) and r["dt"] not in first:
            first[r["dt"]] = list(v[0])
    assert bag(S.first_record_schema(spark, folder).collect()) == bag((d, n) for d, ks in first.items() for n in ks)
    n_elements = sum(len(v) for v in parsed.values() if v)
    assert S.split_json_arrays(spark, folder).count() == n_elements
    if "0315" in first:
        names = first["0315"]

        def records(day):
            return [rec for r in files if r["dt"] == day and parsed[r["doc_id"]]
                    for e in parsed[r["doc_id"]] for reason, rec in [brute.classify_value(e, names)]
                    if reason is None]

        order = [n for n in brute.FIELDS if n in names] + [n for n in names if n not in brute.FIELDS]
        expected = brute.compare(records("0315"), records("0308"), names=order)
        assert bag(S.compare_snapshots(spark, folder).collect()) == bag(expected)
    rows = []
    for r in table(folder, "pair_records"):
        if r["pairs"] is None:
            continue
        count = Counter(p["column"] for p in r["pairs"])
        if any(count[n] > 1 for n in brute.FIELDS):
            continue
        values = {p["column"]: p["value"] for p in r["pairs"]}
        rows.append((r["record_id"],) + tuple(values.get(n) for n in brute.FIELDS))
    assert bag(S.pairs_to_rows(spark, folder).collect()) == bag(rows)
    day = {r["record_id"]: r["dt"] for r in table(folder, "pair_records")}
    sides = [[dict(zip(brute.FIELDS, r[1:])) for r in rows if day[r[0]] == d] for d in ("0315", "0308")]
    assert bag(S.compare_pair_records(spark, folder).collect()) == bag(brute.compare(*sides))


def test_pair_records_belong_to_the_day_of_their_file(spark, tmp_path):
    pairs = lambda app, dt: [{"column": "app_id", "value": app}, {"column": "dt", "value": dt}]
    repeated = pairs("001", "0315") + pairs("001", "0315")
    rows = [(1, "0315", pairs("001", "0314")), (2, "0308", pairs("001", "0308")), (3, "0301", pairs("001", "0315")),
            (4, "0315", None), (5, "0315", repeated), (6, "0315", [])]
    schema = "record_id long, dt string, pairs array<struct<column:string,value:string>>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/pair_records.parquet")
    compared = S.compare_pair_records(spark, str(tmp_path)).collect()
    assert [(r.app_id, r.dt, r.base_dt) for r in compared] == [("001", "0314", "0308")]
    rejected = S.rejected_pair_records(spark, str(tmp_path)).collect()
    assert bag(rejected) == bag([("0315", "null_list", 1), ("0315", "repeated_column", 1)])


def test_store_jobs(spark, folder, decoded):
    lines = table(folder, "text_lines")
    assert dict(J.merge_word_counts(spark, folder).collect()) == dict(brute.word_count(r["line"] for r in lines))
    best = {}
    for r, reason, rec in decoded:
        if reason is None:
            key, order = (rec["dt"], rec["app_id"]), (r["loaded_at"], r["rec_id"])
            if key not in best or order > best[key][0]:
                best[key] = (order, rec, r)
    expected = [(k[0], k[1], v[1]["order_num"], v[1]["dau"], v[1]["deal_user_cnt"], v[2]["rec_id"],
                 v[2]["loaded_at"]) for k, v in best.items()]
    assert bag(J.upsert_daily_snapshots(spark, folder).collect()) == bag(expected)
    assert dict(J.write_snapshot_arrays(spark, folder).collect()) == dict(Counter(k[0] for k in best))


def test_word_count_job_and_requests(spark, folder):
    lines = table(folder, "text_lines")
    names = {r["file_name"] for r in lines}
    if J.DEFAULT_INPUT in names:
        exact = brute.word_count(r["line"] for r in lines if r["file_name"] == J.DEFAULT_INPUT)
        assert bag(J.word_count_job(spark, folder).collect()) == bag((f"{w}: {c}",) for w, c in exact.items())
    expected = []
    for q in table(folder, "count_requests"):
        matched = {f for f in names if brute.glob_match(q["input_glob"] or J.DEFAULT_INPUT, f)}
        if q["output_path"] is None or not matched:
            continue
        exact = brute.word_count(r["line"] for r in lines if r["file_name"] in matched)
        expected += [(q["request_id"], q["operator"] or "Operator", w, c) for w, c in exact.items()]
    assert bag(J.word_count_requests(spark, folder).collect()) == bag(expected)


def test_requested_outputs_take_their_places(spark, tmp_path):
    """Nested paths keep each other's files, a second run replaces the first, and the jobs do not grow in number."""
    pq.write_table(pa.table({"file_name": ["a/1", "a/2"], "line": ["x y x", None]}), tmp_path / "text_lines.parquet")
    jobs = []
    for n in (2, 12):
        wanted = [(i, "a/1", "out" + "/a" * i, None) for i in range(n)] + [(90, "a/2", "none", None), (91, "b", "out", None)]
        requests = spark.createDataFrame(wanted, "request_id long, input_glob string, output_path string, operator string")
        requests.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/count_requests.parquet")
        spark.sparkContext.setJobGroup(f"requests {n}", "")
        J.run_word_count_requests(spark, str(tmp_path), f"{tmp_path}/results")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"requests {n}")))
        for i in range(n):
            folder = tmp_path / "results/out" / "/".join("a" * i)
            assert sorted(r.value for r in spark.read.text(f"{folder}/request_id={i}").collect()) == ["x: 2", "y: 1"]
    assert jobs[0] == jobs[1]
    assert len(list((tmp_path / "results/_replaced").iterdir())) == 1


def test_word_count_job_fails_early(spark, sf_small, scratch):
    with pytest.raises(ValueError):
        J.run_word_count_job(spark, sf_small, None)
    with pytest.raises(J.NoMatchingInput):
        J.run_word_count_job(spark, sf_small, scratch + "/out", "corpus/none/*")


def test_compare_snapshots_needs_a_first_record(spark, sf_small):
    with pytest.raises(S.MissingFirstRecord):
        S.compare_snapshots(spark, sf_small, current_day="0230")
