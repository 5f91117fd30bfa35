"""Writers and readers: ingest output, submission file, CSV exports."""

import os
from tripcast.sources.scans import read_scans_csv


def test_csv_export_with_decimal_codes(spark, tmp_path):
    # Made-up export rows; codes are written as decimals and one field is empty.
    text = ("line_id,trip_type,visit_number,weekday,upc,scan_count,department_description,fineline_number\n"
            '1,999.0,7,Friday,68113152929.0,-1,"CANDY, GUM",1000.0\n'
            "2,999,7,Friday,,1,,\n")
    path = tmp_path / "train.csv"
    path.write_text(text)
    rows = read_scans_csv(spark, str(path), "train").orderBy("line_id").collect()
    assert rows[0]["upc"] == 68113152929 and rows[0]["fineline_number"] == 1000 and rows[0]["trip_type"] == 999
    assert rows[0]["department_description"] == "CANDY, GUM"
    assert rows[1]["upc"] is None and rows[1]["department_description"] is None
