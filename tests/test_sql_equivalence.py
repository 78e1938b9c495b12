"""Each job against SQL stating its expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tablekit.plans import athletes, ledger
from tests.helpers import assert_same_rows, duck_rows


def test_strict_dates_pass_clean_text_and_fail_on_junk(spark, data_root):
    clean = f"{data_root}/sf0.001"
    assert_same_rows(athletes.bios_birth_datetime_strict(spark, clean).collect(),
                     duck_rows(clean, athletes.BIRTH_DATETIME_SQL))
    with pytest.raises(Exception, match="born_date is not a date"):
        athletes.bios_birth_datetime_strict(spark, f"{data_root}/sf0.01").collect()
