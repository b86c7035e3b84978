"""Monthly and yearly sales totals, kept current without reading all of history again.

Totals are stored per history slice (month and store bucket). Every change of history
notes the slices it touches before it touches them; an update counts these again and
takes the others as they are. A stopped update is repeated by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.operators.reports import slice_totals, totals_by_month_and_year
from varejo.plans.load import SLICE_SCHEMA, STALE_TOTALS, TOTALS_COUNTED, finish_overwrite, history_slices, slices_of
from varejo.sources.tables import Warehouse


def update_totals(wh: Warehouse) -> DataFrame:
    """Bring the stored totals up to date, or count all of history the first time; return them by month and year."""
    finish_overwrite(wh)
    history = wh.read_with_layout("sellout_hist")
    if not wh.marked(TOTALS_COUNTED):
        wh.release(STALE_TOTALS, SLICE_SCHEMA)
        wh.replace(slice_totals(history), "slice_totals")
        wh.mark(TOTALS_COUNTED)
    noted = wh.staged(STALE_TOTALS, SLICE_SCHEMA)
    if noted is not None and (stale := slices_of(noted)):
        # At most months times buckets.
        changed = F.broadcast(wh.spark.createDataFrame(stale, "month date, bucket int"))
        same = F.col("semana2_data").eqNullSafe(F.col("month")) & F.col("store_bucket").eqNullSafe(F.col("bucket"))
        kept = wh.read("slice_totals").join(changed, same, "left_anti")
        wh.replace(kept.unionByName(slice_totals(history_slices(history, stale))), "slice_totals")
        wh.release(STALE_TOTALS, SLICE_SCHEMA)
    return totals_by_month_and_year(wh.read("slice_totals"))
