"""Topic producers: one stream polls the service into a response log, and others publish it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailback.ingest.polling import Service, poll
from tailback.ingest.responses import publish
from tailback.operators.ordered import with_global_index
from tailback.schemas import RESPONSE
from tailback.sources.tables import read_table, repartition_small_table, stream_table
from tailback.sources.topics import Topic
from tailback.streaming.sinks import Sink

POLL_TRIGGER = "10 seconds"


def start_polling(
    spark: SparkSession, points: DataFrame, service: Service, log_sink: Sink
) -> StreamingQuery:
    """Poll `service` for every `point` on each trigger and append all results to `log_sink`."""
    indexed_points, num_points = with_global_index(
        points.select("point").distinct(), ["point"], "index"
    )
    if num_points == 0:
        raise ValueError("There are no points to poll.")
    # The source's counter continues across batches and restarts, giving every poll a unique ID.
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", num_points)
        .load()
    )
    poll_id = F.col("value")
    requests = ticks.select(
        poll_id.alias("response_id"), (poll_id % num_points).alias("index")
    )
    responses = poll(requests.join(indexed_points, "index"), service)
    return log_sink.append(responses.select(*RESPONSE.names), POLL_TRIGGER)


def start_publishing(
    spark: SparkSession,
    log_path: str,
    topic: Topic,
    quarantine: Sink,
    geometry: bool = False,
) -> StreamingQuery:
    """Publish every response that arrives in the `log_path` directory; see `responses.publish`."""
    return quarantine.for_each_batch(
        repartition_small_table(
            stream_table(spark, log_path, RESPONSE),
            like=read_table(spark, log_path, RESPONSE),
        ),
        lambda responses, _: publish(responses, topic, quarantine.path, geometry),
    )
