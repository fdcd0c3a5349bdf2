"""The nightly run from a settings file. People, cards and rows are made up for the test."""

import json

import pytest

from cardwatch import nightly_job

HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal\n"


def test_one_command_loads_and_reports_under_configured_names(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/transactions_02032021.txt").write_text(HEADER + "1;2021-03-02 10:00:00;10,00;K1;PAYMENT;SUCCESS;T1\n")
    rows = {"clients": "'C1' client_id, 'Orlov' last_name, 'Oleg' first_name, 'Ilyich' patronymic, date'1970-01-01' date_of_birth, "
                       "'P1' passport_num, cast(null as date) passport_valid_to, '+7900' phone",
            "accounts": "'A1' account, date'2021-03-01' valid_to, 'C1' client", "cards": "'K1' card_num, 'A1' account"}
    for name, row in rows.items():
        spark.sql(f"select {row}, cast(null as timestamp_ntz) create_dt, cast(null as timestamp_ntz) update_dt").write.parquet(f"{tmp_path}/{name}")
    settings = {"landing": f"{tmp_path}/landing", "warehouse": f"{tmp_path}/wh", "names": {"rep_fraud": "fraud_report"},
                "bank": {name: f"{tmp_path}/{name}" for name in rows}}
    assert nightly_job.run(spark, json.loads(json.dumps(settings))) == 1
    assert [r.passport for r in spark.read.parquet(f"{tmp_path}/wh/fraud_report").collect()] == ["P1"]
    for wrong, message in (({"landing": "x"}, "settings lack warehouse"), (settings | {"names": {"no_table": "x"}}, "no such tables"),
                           (settings | {"names": {"rep_fraud": "dim_cards"}}, "two tables")):
        with pytest.raises(ValueError, match=message):
            nightly_job.run(spark, wrong)
