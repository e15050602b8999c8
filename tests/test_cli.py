from gridsurge.__main__ import main
from gridsurge.plans import core
from gridsurge.session import new_work_dir


def test_alerts_command_writes_the_alerts(spark, data_root):
    tables = f"{data_root}/sf0.001"
    out = f"{new_work_dir(spark, 'test-cli')}/alerts"
    main(["alerts", "--tables", tables, "--out", out])
    written = spark.read.parquet(out)
    expected = core.surge_alerts(spark, tables)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_coarse_parameters_from_the_command_line(spark, data_root):
    tables = f"{data_root}/sf0.001"
    out = f"{new_work_dir(spark, 'test-cli-coarse')}/alerts"
    main(["--decimals", "1", "--window", "60", "alerts", "--tables", tables, "--out", out])
    written = spark.read.parquet(out)
    expected = core.surge_alerts_coarse(spark, tables)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
