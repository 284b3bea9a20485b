"""A CSV export keeps its text, and records that can't be read are kept apart."""

from grantlens.plans.ingest import load_csv_export
from grantlens.sources.tables import RAW_PROJECTS

NAMES = RAW_PROJECTS.fieldNames()


def _line(**cells):
    # Made up for the test.
    return ",".join('"' + cells[n].replace('"', '""') + '"' if n in cells else "" for n in NAMES)


def test_text_survives_and_bad_records_are_kept_apart(spark, tmp_path):
    odd = ['a,"b"\nc', "x\r\ny\rz", "\\\"", "  ", " é\t", "#"]
    good = [_line(row_id=str(k), title=t, funding="9007199254740993", start_year="2020.0") for k, t in enumerate(odd)]
    bad = [_line(row_id="7", start_year="soon"), "8,too,few", _line(row_id="9") + ",more", _line(row_id="10", end_date="2020-02-31")]
    text = "\n".join([",".join(NAMES), *good, *bad]) + "\n"
    (tmp_path / "export.csv").write_bytes(text.encode())
    loaded, apart = load_csv_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))
    rows = loaded.orderBy("row_id").collect()
    assert loaded.schema == RAW_PROJECTS
    assert [r.title for r in rows] == odd
    assert {(r.funding, r.start_year, r.goals) for r in rows} == {(9007199254740993, 2020, None)}
    records = sorted(r.record.strip() for r in apart.collect())
    assert len(records) == 4 and "8,too,few" in records and any("soon" in r for r in records)
