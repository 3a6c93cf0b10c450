"""Jobs whose results need more than one step to work out, against plain Python versions of them."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json
import math
import os
from collections import Counter, defaultdict

import brute
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from wordsnap.plans import metric_jobs as M
from wordsnap.plans import report_jobs as R
from wordsnap.plans import snapshot_jobs as S
from wordsnap.plans import source_jobs as I
from wordsnap.plans import store_jobs as J
from wordsnap.plans import text_jobs as T


def bag(rows):
    return Counter(tuple(r) for r in rows)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def number(text):
    is_number = text.isascii() and text.isdigit() and int(text) < 2**63
    return int(text) if is_number else None


def total(*texts):
    """The sum of numbers in 64 bits, or None."""
    values = [number(t) for t in texts]
    return sum(values) if None not in values and sum(values) < 2**63 else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def conforming(folder):
    """Each conforming metric line with its record."""
    found = [(row, *brute.classify(row["json"])) for row in table(folder, "metric_lines")]
    return [(row, record) for row, reason, record in found if reason is None]


@pytest.fixture(scope="module")
def latest(conforming):
    """The record loaded last for each day and app."""
    best = {}
    for row, record in conforming:
        key, order = (record["dt"], record["app_id"]), (row["loaded_at"], row["rec_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, record)
    return {key: record for key, (_, record) in best.items()}


@pytest.fixture(scope="module")
def arrays(folder):
    """The snapshot files in order with their arrays (None if malformed), and each day's schema."""
    files, schemas = [], {}
    for row in sorted(table(folder, "snapshot_arrays"), key=lambda r: r["doc_id"]):
        try:
            body = brute.loads_strict(row["body"])
        except ValueError:
            body = None
        body = body if isinstance(body, list) else None
        files.append((row, body))
        if body and isinstance(body[0], dict):
            schemas.setdefault(row["dt"], sorted(body[0]))
    return files, schemas


def test_comparison_with_formula_and_deltas(spark, folder, conforming):
    sides = [[record for row, record in conforming if row["dt"] == day] for day in ("0315", "0308")]
    wide = brute.compare(*sides)
    kept, deltas = [], []
    for row in wide:
        orders, users, deals = ((number(row[i]), number(row[i + 5])) for i in (1, 2, 3))
        if None not in users and users[0] >= users[1]:
            kept.append((*row, total(row[1], row[6])))
        change = [a - b if None not in (a, b) else None for a, b in (orders, users, deals)]
        ratio = users[0] / users[1] if None not in users and users[1] else None
        deltas.append((row[0], row[4], row[9], *change, ratio))
    assert bag(M.compare_with_formula_filter(spark, folder).collect()) == bag(kept)
    assert bag(M.metric_deltas(spark, folder).collect()) == bag(deltas)


def test_duplicate_keys(spark, folder, conforming):
    groups = defaultdict(list)
    for row, record in conforming:
        groups[row["dt"], record["app_id"]].append((row["rec_id"], tuple(record.values())))
    expected = [(*key, len(rows), len({r[0] for r in rows}), len({r[1] for r in rows}))
                for key, rows in groups.items() if len(rows) > 1]
    assert bag(M.duplicate_snapshot_keys(spark, folder).collect()) == bag(expected)


def test_top_movers(spark, folder, latest):
    by_day = defaultdict(dict)
    for (day, app), record in latest.items():
        if number(record["dau"]) is not None:
            by_day[day][app] = number(record["dau"])
    expected = []
    for run in table(folder, "comparison_runs"):
        current, base = by_day[run["curr_dt"]], by_day[run["base_dt"]]
        moved = sorted((-abs(current[app] - base[app]), app) for app in current.keys() & base.keys())
        expected += [(run["run_id"], rank, app, current[app], base[app], current[app] - base[app])
                     for rank, (_, app) in enumerate(moved[:10], 1)]
    assert bag(M.top_movers_per_run(spark, folder).collect()) == bag(expected)


def test_summaries_of_runs(spark, folder, latest):
    days = defaultdict(dict)
    for (day, app), record in latest.items():
        days[day][app] = number(record["dau"])
    expected = []
    for run in table(folder, "comparison_runs"):
        current, base = days[run["curr_dt"]], days[run["base_dt"]]
        both = current.keys() & base.keys()
        counted = [app for app in both if None not in (current[app], base[app])]
        expected.append((run["run_id"], len(both), len(current) - len(both), len(base) - len(both),
                         sum(current[a] for a in counted), sum(base[a] for a in counted)))
    assert bag(R.summarize_runs(spark, folder).collect()) == bag(expected)


def test_restated_comparisons(spark, folder, conforming, tmp_path):
    def compared(run, moment):
        best = {}
        for row, record in conforming:
            if moment is None or row["loaded_at"] <= moment:
                key = record["dt"], record["app_id"]
                best[key] = max(best.get(key, ()), (row["loaded_at"], row["rec_id"], tuple(record[m] for m in R.METRICS)))
        apps = {app for day, app in best if day == run["curr_dt"]} & {app for day, app in best if day == run["base_dt"]}
        return {app: [(best[run["curr_dt"], app][2][i], best[run["base_dt"], app][2][i]) for i in range(3)] for app in apps}

    # The runs again, requested at times between which many records were loaded.
    runs = table(folder, "comparison_runs")[:8]
    loads = sorted(row["loaded_at"] for row, _ in conforming)
    for i, run in enumerate(runs):
        run["requested_at"] = loads[(i + 1) * len(loads) // 9]
    os.symlink(f"{folder}/metric_lines.parquet", tmp_path / "metric_lines.parquet")
    pq.write_table(pa.Table.from_pylist(runs), tmp_path / "comparison_runs.parquet")
    expected = []
    for run in runs:
        first, now = compared(run, run["requested_at"]), compared(run, None)
        for app, figures in now.items():
            for field, then, current in zip(R.METRICS, first.get(app, [(None, None)] * 3), figures):
                if then != current:
                    expected.append((run["run_id"], app, field, *then, *current))
    assert expected and bag(R.restated_comparisons(spark, str(tmp_path)).collect()) == bag(expected)
    assert R.restated_comparisons(spark, folder).columns == ["run_id", "app_id", "field", "first_value", "first_base_value", "value", "base_value"]


def test_days_against_the_week_before(spark, folder, latest):
    def date(text):
        try:
            return dt.date(2026, int(text[:2]), int(text[2:])) if len(text) == 4 and text.isascii() and text.isdigit() else None
        except ValueError:
            return None

    values = {(app, date(day)): number(record["dau"]) for (day, app), record in latest.items() if date(day) and number(record["dau"]) is not None}
    expected = []
    for (app, day), users in values.items():
        week = [values[app, day - dt.timedelta(i)] for i in range(1, 8) if (app, day - dt.timedelta(i)) in values]
        if week:
            mean = sum(week) / len(week)
            expected.append((app, f"{day:%m%d}", users, len(week), mean, users / mean if mean else None))
    assert bag(R.compare_with_trailing_week(spark, folder).collect()) == bag(expected)


def test_the_word_index_gives_back_every_line(spark, folder, scratch):
    lines = table(folder, "text_lines")
    expected = []
    for row in lines:
        places = defaultdict(list)
        for i, word in enumerate(regex.findall("[A-Za-z0-9_]+", row["line"] or ""), 1):
            places[word].append(i)
        expected += [(word, row["line_id"], row["file_name"], row["line_no"], tuple(at)) for word, at in places.items()]
    got = T.word_index(spark, folder).collect()
    assert Counter((*r[:4], tuple(r.positions)) for r in got) == Counter(expected)


def test_phrases_are_found_in_the_index(spark, scratch):
    lines = spark.createDataFrame([(1, "f", 1, "to be, or not to be"), (2, "f", 2, "be to be to"), (3, "g", 1, None), (4, "g", 2, "To be")],
                                  "line_id long, file_name string, line_no long, line string")
    T.store_word_index(lines, scratch + "/index")
    find = lambda *words: sorted((r.line_id, r.positions) for r in T.find_phrase(spark, scratch + "/index", *words).collect())
    assert find("to", "be") == [(1, [1, 5]), (2, [2])] and find("to", "be", "to") == [(2, [2])]
    assert find("be") == [(1, [2, 6]), (2, [1, 3]), (4, [2])] and find("or", "be") == find("none") == []


def test_stored_days_are_compared_from_their_files(spark, folder, latest):
    sides = [[record for (day, _), record in latest.items() if day == wanted] for wanted in ("0315", "0308")]
    expected = [(*row, total(row[1], row[6])) for row in brute.compare(*sides)
                if None not in (number(row[2]), number(row[7])) and number(row[2]) >= number(row[7])]
    assert bag(J.compare_stored_snapshots(spark, folder).collect()) == bag(expected)


def test_stored_days_keep_empty_days_and_need_no_formula(spark, scratch):
    rows = [("1", "5", "6", "7", "0315"), ("1", "x", "6", "7", "0308"), ("2", "5", "6", "7", "")]
    snapshots = spark.createDataFrame(rows, "app_id string, order_num string, dau string, deal_user_cnt string, dt string")
    J.write_snapshot_arrays_from(snapshots, scratch + "/days")
    assert {r.dt for r in J.stored_elements(spark, scratch + "/days").collect()} == {"0315", "0308", ""}
    assert bag(J.compare_stored_days(spark, scratch + "/days").collect()) == bag([rows[0] + rows[1]])
    assert J.compare_stored_days(spark, scratch + "/days", "0301", "0308").collect() == []


def test_stored_days_stay_in_order_when_sorts_spill(spark, scratch):
    rows = [(f"{i:06d}", "5", "6", "7", day) for i in range(4_000) for day in ("0315", "0308", "0301")]
    snapshots = spark.createDataFrame(rows, "app_id string, order_num string, dau string, deal_user_cnt string, dt string")
    J.write_snapshot_arrays_from(snapshots.repartition(4), scratch + "/days")
    files = glob.glob(scratch + "/days/*/*.txt")
    assert len(files) == 3
    for file in files:
        with open(file) as text:
            assert [r["app_id"] for r in json.load(text)] == sorted({r[0] for r in rows})


def test_changed_metrics_of_every_run(spark, folder, conforming):
    by_day = defaultdict(list)
    for row, record in conforming:
        by_day[row["dt"]].append(record)
    expected = []
    for run in table(folder, "comparison_runs"):
        for wide in brute.compare(by_day[run["curr_dt"]], by_day[run["base_dt"]]):
            expected += [(run["run_id"], wide[0], brute.FIELDS[i], wide[i], wide[i + 5]) for i in (1, 2, 3) if wide[i] != wide[i + 5]]
    assert bag(M.process_compared_rows(spark, folder).collect()) == bag(expected)


def test_all_delivery_formats_meet_in_one_table(spark, folder, conforming, arrays, scratch):
    offers = [(record, (row["loaded_at"], 3, row["rec_id"], 0), "metric_lines") for row, record in conforming]
    refused = Counter(metric_lines=len(table(folder, "metric_lines")) - len(conforming))
    for row, body in arrays[0]:
        for pos, element in enumerate([None] if body is None else body):
            reason, record = brute.classify_value(element)
            refused["snapshot_arrays"] += reason is not None
            if reason is None:
                offers.append((record, (row["written_at"], 2, row["doc_id"], pos), "snapshot_arrays"))
    for row in table(folder, "pair_records"):
        pairs = [(p["column"], p["value"]) for p in row["pairs"] or [] if p["column"] in brute.FIELDS]
        if len(pairs) == 5 and len(dict(pairs)) == 5 and None not in dict(pairs).values():
            offers.append((dict(pairs), (row["loaded_at"], 1, row["record_id"], 0), "pair_records"))
        else:
            refused["pair_records"] += 1
    best = {}
    for record, order, source in offers:
        key = record["dt"], record["app_id"]
        if key not in best or order > best[key][1]:
            best[key] = record, order, source
    expected = [(*(record[n] for n in brute.FIELDS), source, order[0]) for record, order, source in best.values()]
    assert bag(I.consolidate_snapshot_sources(spark, folder, scratch + "/refused").collect()) == bag(expected)
    rejected = spark.read.parquet(scratch + "/refused").collect()
    assert Counter(r.source for r in rejected) == +refused and all(r.reason for r in rejected)


def test_text_files_come_out_clean(spark, folder):
    expected = []
    for row in table(folder, "text_files"):
        content = gzip.decompress(row["content"]) if row["path"].endswith(".gz") else row["content"]
        content = content[3:] if content[:3] == b"\xef\xbb\xbf" else content
        try:
            encoding, text = "utf-8", content.decode()
        except UnicodeDecodeError:
            encoding, text = "latin-1", "".join(map(chr, content))
        lines = regex.split("\r\n|\r|\n", text)
        lines = lines if lines[-1] else lines[:-1]
        expected.append((row["path"], encoding, len(lines), "".join(line + "\n" for line in lines)))
    assert bag(I.normalize_text_files(spark, folder).collect()) == bag(expected)


def test_schema_drift(spark, folder, arrays):
    files, schemas = arrays
    drift = Counter()
    for row, body in files:
        for element in body or []:
            if isinstance(element, dict) and row["dt"] in schemas:
                schema = set(schemas[row["dt"]])
                drift.update((row["dt"], name, "extra") for name in element.keys() - schema)
                drift.update((row["dt"], name, "missing") for name in schema - element.keys())
    assert bag(S.schema_drift_keys(spark, folder).collect()) == bag((*key, n) for key, n in drift.items())


def test_quarantine_summary(spark, folder, arrays):
    files, schemas = arrays
    rejected = defaultdict(list)
    for row, body in files:
        if body is None:
            rejected[row["dt"], "malformed"].append(row["doc_id"])
        for element in body or []:
            if not isinstance(element, dict):
                reason = "not_object"
            else:
                reason = brute.classify_value(element, schemas.get(row["dt"], ()))[0]
            if reason:
                rejected[row["dt"], reason].append(row["doc_id"])
    expected = [(*key, len(ids), len(set(ids))) for key, ids in rejected.items()]
    assert bag(S.quarantine_summary_arrays(spark, folder).collect()) == bag(expected)


def test_array_runs_use_the_schema_of_their_current_day(spark, folder, arrays, scratch):
    files, schemas = arrays
    expected, unusable = [], []
    for run in table(folder, "comparison_runs"):
        names = schemas.get(run["curr_dt"])
        if names is None or "app_id" not in names:
            unusable.append((run["run_id"], "no_first_record" if names is None else "no_key"))
            continue
        sides = [[record for row, body in files if row["dt"] == day for element in body or []
                  for reason, record in [brute.classify_value(element, names)] if reason is None]
                 for day in (run["curr_dt"], run["base_dt"])]
        for row in brute.compare(*sides, names=names):
            fields = tuple(zip(names, row[:len(names)], row[len(names):]))
            expected.append((run["run_id"], row[names.index("app_id")], fields))
    got = S.compare_snapshot_arrays_many_runs(spark, folder, scratch + "/unusable").collect()
    assert bag((r.run_id, r.app_id, tuple(map(tuple, r.fields))) for r in got) == bag(expected)
    reported = spark.read.parquet(scratch + "/unusable").select("run_id", "reason").collect()
    assert bag(reported) == bag(unusable)


def test_runs_without_a_usable_schema_are_reported(spark, tmp_path):
    bodies = [(1, "0301", '[{"app_id": "1", "x": "a"}]'), (2, "0302", '[{"x": "b"}]'), (3, "0303", "[null]")]
    files = spark.createDataFrame(bodies, "doc_id long, dt string, body string")
    files.selectExpr("*", "'p' as path").write.parquet(f"{tmp_path}/snapshot_arrays.parquet")
    runs = [("same", "0301", "0301"), ("keyless", "0302", "0301"), ("headless", "0303", "0301"), ("absent", "0304", "0301")]
    spark.createDataFrame(runs, "run_id string, curr_dt string, base_dt string").write.parquet(f"{tmp_path}/comparison_runs.parquet")
    got = S.compare_snapshot_arrays_many_runs(spark, str(tmp_path), f"{tmp_path}/unusable").collect()
    assert [(r.run_id, r.app_id, [tuple(f) for f in r.fields]) for r in got] == [("same", "1", [("app_id", "1", "1"), ("x", "a", "a")])]
    reported = spark.read.parquet(f"{tmp_path}/unusable").select("run_id", "reason").collect()
    assert bag(reported) == bag([("keyless", "no_key"), ("headless", "no_first_record"), ("absent", "no_first_record")])


def test_word_weights_and_unicode_words(spark, folder):
    counts, words = defaultdict(Counter), Counter()
    for row in table(folder, "text_lines"):
        counts[row["file_name"]].update(t for t in brute.split_tokens(row["line"]) if t)
        words.update(regex.findall(r"[\p{L}\p{M}\p{Nd}\p{Pc}]+", row["line"] or ""))
    n_files = Counter(word for found in counts.values() for word in found)
    n = sum(1 for found in counts.values() if found)
    got = {(r.file_name, r.word): r for r in T.word_weights_per_file(spark, folder).collect()}
    assert got.keys() == {(name, word) for name, found in counts.items() for word in found}
    for (name, word), row in got.items():
        assert (row.cnt, row.n_files) == (counts[name][word], n_files[word])
        assert row.weight == pytest.approx(row.cnt * math.log(n / row.n_files))
    assert dict(T.word_count_unicode(spark, folder).collect()) == dict(words)


def test_small_vocabularies_are_estimated_closely(spark, tmp_path):
    lines = spark.range(5000).selectExpr(
        "concat('f', id) as file_name", "array_join(transform(sequence(1, 15), i -> concat('w', id * 31 + i)), ' ') as line")
    lines.write.parquet(f"{tmp_path}/text_lines.parquet")
    estimates = T.approx_distinct_words_per_file(spark, str(tmp_path))
    assert estimates.count() == 5000 and estimates.where("abs(est_distinct - 15) > 0.75").count() == 0


def test_text_files_are_counted_from_disk(spark, tmp_path):
    # Made up for the test: every way of ending a line, a byte-order mark, Latin-1 and two gzip pieces.
    files = {"a.txt": b"\xef\xbb\xbfone two\r\n\r\n two\rone", "b (1).TXT": "café one\n".encode("latin-1"), "empty.txt": b"",
             "c.txt.gz": gzip.compress(b"three\n") + gzip.compress(b"one\n\n")}
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    for _ in range(2):
        counted = J.count_text_files(spark, f"{tmp_path}/in/*", f"{tmp_path}/out")
        assert bag(counted.collect()) == bag([("one: 4",), ("two: 2",), (": 3",), ("caf: 1",), ("three: 1",)])
    with pytest.raises(ValueError):
        J.count_text_files(spark, f"{tmp_path}/in/*", None)
    with pytest.raises(J.NoMatchingInput):
        J.count_text_files(spark, f"{tmp_path}/in/*.csv", f"{tmp_path}/none")


def test_rejected_records_replace_the_quarantine_table(spark, folder, conforming, scratch):
    for _ in range(2):
        accepted = M.decode_metric_records(spark, folder, quarantine=scratch + "/rejected").count()
    rejected = spark.read.parquet(scratch + "/rejected")
    assert accepted == len(conforming)
    assert rejected.count() == len(table(folder, "metric_lines")) - accepted
    assert rejected.where("reason is null or json is null").count() == 0
