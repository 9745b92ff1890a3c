"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from placetraits.plans import jobs, reference_sql, streams

from .compare import diff, duck_rows
from .conftest import data_dir

CASES = sorted(reference_sql.all_queries().items())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, name, sql, tables):
    folder = data_dir(tables)
    cols, expected = duck_rows(folder, sql)
    job = getattr(jobs, name, None) or getattr(streams, name)
    df = job(spark, folder)
    got = df.select(*cols).collect()
    extra, missing = diff(got, expected)
    assert not extra and not missing, f"{name}: extra {list(extra)[:3]} missing {list(missing)[:3]}"
