"""SQL access to the delivery table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from mailframe.schema import DELIVERIES
from mailframe.sources.tables import bind


#: Reply pairs of a view whose reply came within some seconds.  Times are cut into bands of
#: that width and a message meets only the replies of its own band and the next, so
#: statements stay fast where two people exchange thousands of messages.
REPLIES_WITHIN = """
CREATE OR REPLACE TEMPORARY FUNCTION {function}(longest BIGINT COMMENT 'seconds, at least 1')
RETURNS TABLE (id STRING, response_id STRING, sender STRING, response_sender STRING,
               original_subject STRING, response_subject STRING, response_time BIGINT)
RETURN
SELECT o.id, r.id, o.sender, r.sender, o.subject, r.subject, unix_seconds(r.date) - unix_seconds(o.date)
FROM (SELECT *, floor(unix_seconds(date) / longest) AS band FROM {view} WHERE subject <> '') o
JOIN (SELECT *, explode(array(floor(unix_seconds(date) / longest), floor(unix_seconds(date) / longest) - 1)) AS band FROM {view}) r
  ON r.recipient = o.sender AND r.sender = o.recipient AND r.band = o.band AND contains(r.subject, o.subject)
 AND unix_seconds(r.date) - unix_seconds(o.date) BETWEEN 1 AND longest
"""


def register_emails_view(deliveries: DataFrame, name: str = "emails",
                         storage: StorageLevel | None = None) -> DataFrame:
    """Bind the delivery schema by column name and expose the table to SQL as ``name``.

    ``storage`` optionally persists the table first (for example
    ``StorageLevel.MEMORY_AND_DISK`` for a batch of queries, or
    ``StorageLevel.DISK_ONLY`` for a long-lived session), so queries written
    against the view keep working unchanged.

    The table function ``<name>_replies_within(seconds)`` gives statements the
    reply pairs of the view, see :data:`REPLIES_WITHIN`.
    """
    bound = bind(deliveries, DELIVERIES)
    if storage is not None:
        bound = bound.persist(storage)
    bound.createOrReplaceTempView(name)
    bound.sparkSession.sql(REPLIES_WITHIN.format(function=f"{name}_replies_within", view=name))
    return bound
