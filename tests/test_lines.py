"""Raw rating lines: header detection, validation edge cases, per-file reports and the
text round trip."""

from __future__ import annotations

import os

import pytest

# Made-up file lines covering every accepted and rejected form.
CASES = [
    ("1,2,3.0,4", (1, 2, 3.0, 4)),
    ("1,2,3.0,4\r", (1, 2, 3.0, 4)),
    ("1,2,3.0,4,x", (1, 2, 3.0, 4)),
    ("1,2,3.0,4,", (1, 2, 3.0, 4)),
    (" 1 ,\t2, 3.5 ,4 \r", (1, 2, 3.5, 4)),
    ("1,2,4,-13", (1, 2, 4.0, -13)),
    ("-5,2,0.0,4", (-5, 2, 0.0, 4)),
    ("99999999999,2,3.0,1700000000000", (99999999999, 2, 3.0, 1700000000000)),
    ("1,2,7.5,4", (1, 2, 7.5, 4)),
    ("1,2,3.0", None),
    ("1,,3.0,4", None),
    ("1.5,2,3.0,4", None),
    ("u12,2,3.0,4", None),
    ("1,2,four,4", None),
    ("1,2,NaN,4", None),
    ("1,2,Infinity,4", None),
    ("1,2,1e400,4", None),
    ("1,2,3.0,99999999999999999999", None),
    ('"1","2","3.0","4"', None),
    ("1::2::3.0::4", None),
    ("1\t2\t3.0\t4", None),
    ("", None),
    (" \r", None),
    ("\r\r", None),
    ("user_id,item_id,rating,ts", None),
    ("﻿userId,movieId,rating,timestamp", None),
]


def _lines(spark, values, file="f.csv"):
    rows = [(i + 1, file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, value string")


def test_export_nested_slices_writes_crlf_outputs(spark, data_dir, scratch_dir):
    from latentrec.plans import line_ingest

    folder = os.path.join(data_dir, "odd")
    out = os.path.join(scratch_dir, "slices")
    quarantine = os.path.join(scratch_dir, "quarantine")
    summary = {r["slice"]: r for r in line_ingest.export_nested_slices(spark, folder, out, quarantine=quarantine).collect()}
    assert sorted(summary) == [1, 2, 3, 4, 5]
    counts = [summary[i]["n_rows"] for i in range(1, 6)]
    assert counts == sorted(counts) and counts[-1] == line_ingest.read_ratings(spark, folder).count()
    for i in range(1, 6):
        if summary[i]["n_rows"] == 0:
            continue
        part_dir = os.path.join(out, f"slice={i}")
        data = b"".join(open(os.path.join(part_dir, f), "rb").read() for f in os.listdir(part_dir) if f.startswith("part-"))
        lines = data.split(b"\r\n")
        assert lines[-1] == b"" and len(lines) - 1 == summary[i]["n_rows"]
        assert not any(b"\n" in line for line in lines)
    assert spark.read.parquet(quarantine).count() == line_ingest.quarantine_invalid_lines(
        spark, folder, os.path.join(scratch_dir, "q2")).count()
    with pytest.raises(Exception):
        line_ingest.export_nested_slices(spark, folder, out, quarantine=os.path.join(scratch_dir, "q3"))


def test_write_predictions_refuses_to_overwrite(spark, data_dir, scratch_dir):
    from latentrec.plans import saved_model

    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch_dir, "pred")
    first = saved_model.write_predictions(spark, folder, out).count()
    with pytest.raises(Exception):
        saved_model.write_predictions(spark, folder, out)
    assert saved_model.write_predictions(spark, folder, out, mode="overwrite").count() == first
