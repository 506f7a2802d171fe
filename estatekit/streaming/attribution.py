"""First agents as a stream of form events.

A streaming aggregation keeps, per unit, the least ``(obtained_at,
agent_no)`` seen so far for form 3 and form 5, so an earlier event that
arrives late replaces the current first agent and a re-delivered event
changes nothing. In update mode each micro-batch emits the units it touched
with their current values; ``foreachBatch`` writes them under the batch id.
Because the values only ever decrease, the current answer is the per-unit
minimum over that change log, which :func:`first_agents_from_log` computes.

State holds one small row per unit (two candidates), so it is bounded by the
unit master rather than by the number of events; it has no watermark because
a first agent never expires. The change log grows by the units touched per
batch and can be compacted into one folder by rewriting the per-unit minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatekit.operators.attribution import ATTRIBUTION_FORMS

FORM_EVENT_SCHEMA = ("event_id bigint, cuntcode string, form_type int, agent_no string, "
                     "obtained_at timestamp_ntz, recorded_at timestamp_ntz")


def _candidate(form: int):
    return F.min(F.when(F.col("form_type") == F.lit(form), F.struct("obtained_at", "agent_no")))


def first_agent_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the current first (time, agent) per unit and form."""
    usable = stream.where(F.col("cuntcode").isNotNull() & F.col("agent_no").isNotNull()
                          & F.col("form_type").isin(*ATTRIBUTION_FORMS))
    return usable.groupBy("cuntcode").agg(_candidate(3).alias("form3"), _candidate(5).alias("form5"))


def start_first_agents(stream: DataFrame, log: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    writer = (first_agent_state(stream).writeStream.outputMode("update")
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def first_agents_from_log(spark: SparkSession, log: str) -> DataFrame:
    """``cuntcode, FirstForm3AgentNo, FirstForm5AgentNo`` as of the latest batch."""
    return (spark.read.parquet(log).groupBy("cuntcode")
            .agg(F.min("form3")["agent_no"].alias("FirstForm3AgentNo"),
                 F.min("form5")["agent_no"].alias("FirstForm5AgentNo")))
