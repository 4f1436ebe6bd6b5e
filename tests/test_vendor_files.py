"""Loading a folder of vendor CSV files.  All files are made up."""

import datetime as dt
import gzip

from barsight.sources.vendor_files import load_vendor_files
from barsight.sources.warehouse import Warehouse

FETCHED = dt.datetime(2024, 1, 10, 21, 30)


def day(n):
    return dt.datetime(2024, 1, n)


def test_each_file_by_its_own_header(spark, tmp_path, warehouse):
    files = {
        "AA_1_20240110T213000.csv": "Date,Open,Close,Volume\n2024-01-02 00:00:00-05:00,1,2.5,10\n2024-01-03 00:00:00-05:00,1,NaN,20.0\n",
        # Other order, a byte order mark, Windows line ends, quotes, an unknown column, a blank line and no last line break.
        "BRK%2FB_x_2_20240110T213000.5.csv": '\ufeffClose,"Note, or none",Capital Gains, Date \r\n7,"a ""b"",\nc",0.5,2024-01-02 00:00:00-05:00\r\n\r\n8,,,"2024-01-02 00:00:00-05:00"\r\n9,,,soon\r\n,,,',
        # A later fetch revises a day.
        "AA_2_20240111T213000.csv": "Volume,Date,Close\n11,2024-01-02 00:00:00-05:00,3.5\nmany,2024-01-04 00:00:00-05:00,4\n",
        "CC_1_20240110T213000.csv": "Open,Close\n1,2\n",
        "DD_1_20240110T213000.csv": "Date,Close\n",
        "EE_1_20240110T213000.csv": "",
        "notes.csv": "Date,Close\n2024-01-02 00:00:00-05:00,1\n",
    }
    folder = tmp_path / "fetched"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    packed = gzip.compress(files["AA_1_20240110T213000.csv"].encode())
    (folder / "F+F_1_20240110T213000.csv.gz").write_bytes(packed)
    (folder / "GG_1_20240110T213000.csv.gz").write_bytes(b"not packed at all")

    log = {r.file.split("_2024")[0]: tuple(r)[:-1] for r in load_vendor_files(spark, str(folder), warehouse).collect()}
    assert log == {
        "AA_1": ("AA", 1, FETCHED, 2, 0, 2, day(2), day(3)),
        "BRK%2FB_x_2": ("BRK/B_x", 2, FETCHED.replace(microsecond=500_000), 4, 2, 1, day(2), day(2)),
        "AA_2": ("AA", 2, FETCHED + dt.timedelta(days=1), 2, 0, 2, day(2), day(4)),
        "CC_1": ("CC", 1, FETCHED, 1, 1, 0, None, None),
        "DD_1": ("DD", 1, FETCHED, 0, 0, 0, None, None),
        "F+F_1": ("F+F", 1, FETCHED, 2, 0, 2, day(2), day(3)),
        "GG_1": ("GG", 1, FETCHED, 0, 0, 0, None, None),
        "notes.csv": (None, None, None, 1, 0, 1, day(2), day(2)),
    }
    house = Warehouse(spark, warehouse)
    bars = {(r.ticker, r.ts.day): (r.open, r.close, r.volume) for r in house.read("file_bars").collect()}
    assert bars.pop(("BRK/B_x", 2)) in [(None, 7.0, None), (None, 8.0, None)]
    assert bars == {
        ("AA", 2): (None, 3.5, 11), ("AA", 3): (1.0, None, 20), ("AA", 4): (None, 4.0, None),
        ("F+F", 2): (1.0, 2.5, 10), ("F+F", 3): (1.0, None, 20),
    }
    rejected = {(r.file[:2], r.line) for r in house.read("rejected_lines").collect()}
    assert rejected == {("BR", "9,,,soon"), ("BR", ",,,"), ("CC", "1,2")}
