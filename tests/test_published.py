"""The published staging view equals staging, in any session and after an append."""

import os

from pricelens.plans.models import raw_prices, stg, usd_rates
from pricelens.plans.published import publish_staging_view


def test_later_sessions_see_appended_rows(spark, small_dir, odd_dir, scratch):
    for at, folder in enumerate((small_dir, odd_dir)):
        database = f"published_view_{at}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        table = lambda name: {"name": f"{database}.{name}", "path": os.path.join(scratch, f"{database}_{name}"), "mode": "overwrite"}
        raw = raw_prices(spark, folder)
        raw.where("record_source = 'scraper_v2'").write.saveAsTable(**table("raw"))
        usd_rates(spark, folder).write.saveAsTable(**table("rates"))
        publish_staging_view(spark, f"{database}.raw", f"{database}.rates", f"{database}.stg_prices").count()
        raw.where("record_source is distinct from 'scraper_v2'").write.insertInto(f"{database}.raw")
        seen = spark.newSession().table(f"{database}.stg_prices")
        before_shuffle = seen._jdf.queryExecution().executedPlan().toString().rsplit("WindowGroupLimit", 1)[-1]
        assert "FileScan" in before_shuffle and "AS price_id" not in before_shuffle
        wanted = stg(spark, folder)
        assert seen.schema.simpleString() == wanted.schema.simpleString()
        assert sorted(map(repr, seen.collect())) == sorted(map(repr, wanted.collect()))
