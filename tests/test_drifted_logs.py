"""A download log whose columns have drifted: failing rows are set aside unchanged, the rest is converted."""

from __future__ import annotations

import pytest
from test_streaming import deliver, multiset, split_files

from shoplake.functions.flatten import flatten_structs
from shoplake.operators.validation import accepts
from shoplake.plans import runs
from shoplake.schemas import DOWNLOAD_SCHEMA
from shoplake.session import scratch_path
from shoplake.sinks import files
from shoplake.sources.tables import read_parquet_source
from shoplake.streaming import jobs

TRUE, FALSE = {"true", "t", "yes", "y", "on", "1"}, {"false", "f", "no", "n", "off", "0"}


def failing_paths(row):
    details, found = row.details, []
    if details is not None:
        if details.ci is not None and details.ci.lower() not in TRUE | FALSE:
            found.append("details.ci")
        if details.distro is not None and details.distro.libc is not None:
            found.append("details.distro.libc.version")
        if details.rustc_version is not None:
            found.append("details.rustc_version")
    return ",".join(found)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_stream_keeps_failing_rows_as_delivered(spark, root):
    mirror = read_parquet_source(spark, root, "mirror_downloads")
    flat = [tuple(r) for r in flatten_structs(mirror).collect()]
    want = [(*values, paths) for values, row in zip(flat, mirror.collect(), strict=True) if (paths := failing_paths(row))]
    got = runs.stream_quarantined(spark, root)
    assert got.columns == [*flatten_structs(mirror).columns, "failing_paths"]
    assert multiset(got) == sorted(want, key=repr) and want


def test_merged_log_has_all_valid_rows_in_declared_types(spark, root):
    main, mirror = (read_parquet_source(spark, root, name) for name in ("file_downloads", "mirror_downloads"))
    got = runs.merged_download_logs(spark, root)
    assert got.dtypes == flatten_structs(spark.createDataFrame([], DOWNLOAD_SCHEMA)).dtypes
    names = flatten_structs(mirror).columns
    want = [tuple(r) for r in flatten_structs(main).collect()]
    for values, row in zip(flatten_structs(mirror).collect(), mirror.collect(), strict=True):
        if not failing_paths(row):
            value = dict(zip(names, values, strict=True))
            if value["details_ci"] is not None:
                value["details_ci"] = value["details_ci"].lower() in TRUE
            want.append(tuple(value.get(c) for c in got.columns))
    assert multiset(got) == sorted(want, key=repr)


def test_files_of_different_types_arrive_in_one_stream_across_restarts(spark, sf001):
    folder, main, parts = split_files(spark, sf001, "file_downloads", 3)
    _, mirror, drifted = split_files(spark, sf001, "mirror_downloads", 2)
    out = scratch_path(spark, "test-drifted-out")
    run = lambda: jobs.stream_ingest_downloads(spark, folder, f"{out}/store", f"{out}/quarantine", f"{out}/ckpt")
    deliver(folder, "file_downloads", [parts[0], drifted[0]])
    run()
    deliver(folder, "file_downloads", [*parts[1:], drifted[1]])
    run()
    run()
    failing = [row for row in mirror.collect() if failing_paths(row)]
    kept = jobs.quarantined(spark, f"{out}/quarantine")
    assert len(kept) == 1 and multiset(kept[0].select(mirror.columns)) == sorted(map(tuple, failing), key=repr)
    store = files.read_partitioned(spark, f"{out}/store", DOWNLOAD_SCHEMA)
    assert store.count() == main.count() + mirror.count() - len(failing)


def test_a_batch_that_is_redone_replaces_its_rows(spark, sf001):
    folder, main, parts = split_files(spark, sf001, "file_downloads", 2)
    deliver(folder, "file_downloads", parts)
    out = scratch_path(spark, "test-redone-out")
    for checkpoint in ("first", "second"):  # a lost checkpoint makes the stream process batch 0 again
        jobs.stream_ingest_downloads(spark, folder, f"{out}/store", f"{out}/quarantine", f"{out}/{checkpoint}")
    assert multiset(files.read_partitioned(spark, f"{out}/store", DOWNLOAD_SCHEMA)) == multiset(files.with_partitions(main))


def test_words_with_blanks_are_no_flags(spark):
    df = spark.createDataFrame([("yes",), (" yes",), ("OFF",), ("off ",), ("",)], "v string")
    assert [r[0] for r in df.select(accepts("bool", df.schema["v"].dataType, df.v)).collect()] == [True, False, True, False, False]
