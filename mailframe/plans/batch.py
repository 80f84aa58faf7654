"""Batch jobs over a folder of stored tables, one function per question.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``stored_deliveries``, ``mail_files`` or ``mail_archives``,
each a ``<name>.parquet`` table) and returns the answer as a DataFrame.  Jobs
that must store something (ingestion, quarantine, JSON export, packing) write
under a fresh folder below ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.operators import audit, copies, lookalikes, parse, people, phrases, quoted, reach, replies, search, sketches, traffic
from mailframe.plans import ingest, report, review
from mailframe.session import scratch_path
from mailframe.sources import archives as archive_source
from mailframe.sources import tables
from mailframe.sources.pickles import write_pickled_rows
from mailframe.sources.sequencefiles import corpus_manifest as manifest_of, read_sequencefiles


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_deliveries(spark, tables.table_path(tables_dir, "stored_deliveries"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_records(spark, tables.table_path(tables_dir, "mail_files"))


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_archives(spark, tables.table_path(tables_dir, "mail_archives"))


# --- traffic over the stored delivery table ---------------------------------

def direct_counts(spark, tables_dir):
    """Direct mail received per recipient."""
    return traffic.direct_counts(_deliveries(spark, tables_dir))


def broadcast_counts(spark, tables_dir):
    """Broadcast mail sent per sender."""
    return traffic.broadcast_counts(_deliveries(spark, tables_dir))


def top_direct_recipients(spark, tables_dir):
    """The 3 heaviest direct-mail recipients."""
    return traffic.top_direct_recipients(_deliveries(spark, tables_dir))


def top_broadcast_senders(spark, tables_dir):
    """The 3 heaviest broadcast senders."""
    return traffic.top_broadcast_senders(_deliveries(spark, tables_dir))


def fanout_histogram(spark, tables_dir):
    """Messages per recipient count."""
    return traffic.fanout_histogram(_deliveries(spark, tables_dir))


def sender_traffic_summary(spark, tables_dir):
    """Per-sender message split into direct, broadcast and recipient-less mail."""
    return traffic.sender_traffic_summary(_deliveries(spark, tables_dir))


def recipient_traffic_summary(spark, tables_dir):
    """Per-recipient direct and broadcast mail and distinct senders."""
    return traffic.recipient_traffic_summary(_deliveries(spark, tables_dir))


def correspondent_pairs(spark, tables_dir):
    """Weighted who-mails-whom edge list."""
    return traffic.correspondent_pairs(_deliveries(spark, tables_dir))


def mutual_correspondents(spark, tables_dir):
    """People who have written to each other."""
    return traffic.mutual_correspondents(_deliveries(spark, tables_dir))


def top_recipients_per_sender(spark, tables_dir):
    """Each sender's 3 most-mailed recipients."""
    return traffic.top_recipients_per_sender(_deliveries(spark, tables_dir))


def daily_message_volume(spark, tables_dir):
    """Messages, delivery rows and senders per UTC day."""
    return traffic.daily_message_volume(_deliveries(spark, tables_dir))


# --- approximate answers ------------------------------------------------------

def approx_direct_counts(spark, tables_dir):
    """Estimated direct mail per recipient."""
    return sketches.approx_direct_counts(_deliveries(spark, tables_dir))


def approx_broadcast_counts(spark, tables_dir):
    """Estimated broadcast mail per sender."""
    return sketches.approx_broadcast_counts(_deliveries(spark, tables_dir))


def approx_top_direct_recipients(spark, tables_dir):
    """Approximate top-3 direct-mail recipients."""
    return sketches.approx_top_direct_recipients(_deliveries(spark, tables_dir))


def approx_top_broadcast_senders(spark, tables_dir):
    """Approximate top-3 broadcast senders."""
    return sketches.approx_top_broadcast_senders(_deliveries(spark, tables_dir))


def approx_distinct_correspondents(spark, tables_dir):
    """Estimated distinct recipients per sender."""
    return sketches.approx_distinct_correspondents(_deliveries(spark, tables_dir))


def approx_distinct_message_ids(spark, tables_dir):
    """Estimated number of distinct messages."""
    return sketches.approx_distinct_message_ids(_deliveries(spark, tables_dir))


# --- replies ------------------------------------------------------------------

def reply_pairs(spark, tables_dir):
    """Every reply pair."""
    return replies.reply_pairs(_deliveries(spark, tables_dir))


def fastest_responses(spark, tables_dir):
    """The 5 fastest replies."""
    return replies.fastest_responses(_deliveries(spark, tables_dir))


def banded_fastest_responses(spark, tables_dir):
    """The 5 fastest replies, computed over widening time bands."""
    return replies.banded_fastest_responses(_deliveries(spark, tables_dir))


def first_responses(spark, tables_dir):
    """First reply time, pairs and responders per answered message."""
    return replies.first_responses(_deliveries(spark, tables_dir))


def response_times_by_sender(spark, tables_dir):
    """Reply-time statistics per original sender."""
    return replies.response_times_by_sender(_deliveries(spark, tables_dir))


def sender_reply_rate(spark, tables_dir):
    """Share of answerable messages that drew a reply, per sender."""
    return replies.sender_reply_rate(_deliveries(spark, tables_dir))


def unanswered_messages(spark, tables_dir):
    """Answerable messages that never drew a reply."""
    return replies.unanswered_messages(_deliveries(spark, tables_dir))


def response_time_quantiles(spark, tables_dir):
    """Approximate median, p90 and p99 reply time."""
    return replies.response_time_quantiles(_deliveries(spark, tables_dir))


# --- raw mail records ------------------------------------------------------------

def corpus_manifest(spark, tables_dir):
    """Every record name of the packed corpus."""
    return manifest_of(_records(spark, tables_dir))


def decode_mail_text(spark, tables_dir):
    """Records decoded to text."""
    return audit.decode_mail_text(_records(spark, tables_dir))


def extract_headers(spark, tables_dir):
    """Ingested header fields of every record with headers."""
    return parse.extract_headers(_records(spark, tables_dir))


def normalize_dates(spark, tables_dir):
    """Parsed Date header of every record that has one."""
    return audit.normalize_dates(_records(spark, tables_dir))


def message_recipients(spark, tables_dir):
    """Recipient sets from To, X-cc and X-bcc."""
    return audit.message_recipients(_records(spark, tables_dir))


def recipients_standard_headers(spark, tables_dir):
    """Recipient sets from To, Cc and Bcc."""
    return audit.message_recipients(_records(spark, tables_dir), parse.STANDARD_RECIPIENT_FIELDS)


def non_message_files(spark, tables_dir):
    """Records that are not mail."""
    return audit.non_message_files(_records(spark, tables_dir))


def validate_mail_files(spark, tables_dir):
    """Problems of every record, with failing records written to a quarantine folder."""
    from mailframe.plans.quality import quarantine_records

    return quarantine_records(_records(spark, tables_dir), scratch_path(spark, "quarantine"))


def mailbox_summary(spark, tables_dir):
    """Per-mailbox profile of the packed corpus."""
    return audit.mailbox_summary(_records(spark, tables_dir))


def duplicate_message_ids(spark, tables_dir):
    """Message-IDs carried by several records."""
    return audit.duplicate_message_ids(_records(spark, tables_dir))


def ingest_sequencefile_corpus(spark, tables_dir):
    """Parse every mail record and store the delivery table (20 Parquet files)."""
    destination = scratch_path(spark, "stored-deliveries")
    ingest.ingest_records(_records(spark, tables_dir), destination)
    return tables.read_deliveries(spark, destination)


def build_messages_table(spark, tables_dir):
    """Parse every mail record and store the messages table."""
    destination = scratch_path(spark, "messages")
    ingest.build_messages_table(_records(spark, tables_dir), destination)
    return tables.read_messages(spark, destination)


def _stored_messages_deliveries(spark, tables_dir):
    destination = scratch_path(spark, "messages")
    ingest.build_messages_table(_records(spark, tables_dir), destination)
    messages = tables.read_messages(spark, destination)
    return parse.explode_deliveries(messages.withColumn("recipients_list", F.col("recipients")),
                                    keep=("path", "recipients_list"))


def reply_pairs_detail(spark, tables_dir):
    """Every reply pair among the raw records, with both record paths."""
    from mailframe.operators.detail import reply_pairs_detail as detail

    return detail(_stored_messages_deliveries(spark, tables_dir))


def fastest_responses_detail(spark, tables_dir):
    """The 5 fastest replies among the raw records, with paths and recipient sets."""
    from mailframe.operators.detail import fastest_responses_detail as detail

    return detail(_stored_messages_deliveries(spark, tables_dir))


# --- archives --------------------------------------------------------------------

def expand_archives(spark, tables_dir):
    """Every file member of every landed archive."""
    return archive_source.expand_archives(_archives(spark, tables_dir))


def archive_manifest(spark, tables_dir):
    """Every entry of every landed archive, directories included."""
    return archive_source.archive_manifest(_archives(spark, tables_dir))


def pack_sequencefiles(spark, tables_dir):
    """Members of landed archives packed into SequenceFiles, read back."""
    destination = scratch_path(spark, "packed")
    ingest.pack_archives(_archives(spark, tables_dir), destination)
    return read_sequencefiles(spark, destination)


def ingest_archive_corpus(spark, tables_dir):
    """Landed archives through packing and parsing to the stored delivery table."""
    root = scratch_path(spark, "archive-ingest")
    ingest.ingest_archive_corpus(_archives(spark, tables_dir), f"{root}/deliveries", f"{root}/packed")
    return tables.read_deliveries(spark, f"{root}/deliveries")


# --- reports -------------------------------------------------------------------------

def mail_report(spark, tables_dir):
    """The three-question report over the stored delivery table."""
    return report.mail_report(_deliveries(spark, tables_dir))


def mail_report_from_files(spark, tables_dir):
    """The report straight from raw records, parsing each record once."""
    deliveries = parse.parse_deliveries(_records(spark, tables_dir))
    return report.mail_report(deliveries)


def mail_report_from_archives(spark, tables_dir):
    """The report from landed archives through expansion and parsing."""
    records = archive_source.expand_archives(_archives(spark, tables_dir)).select("path", "content")
    return report.mail_report(parse.parse_deliveries(records))


def report_json_export(spark, tables_dir):
    """The report rows as JSON objects, written per route."""
    return report.export_report_json(_deliveries(spark, tables_dir), scratch_path(spark, "report-json"))


# --- graphs --------------------------------------------------------------------------

def mail_threads(spark, tables_dir):
    """Conversation threads linked by reply pairs."""
    from mailframe.operators import graph

    return graph.mail_threads(_deliveries(spark, tables_dir))


def reply_chain_depth(spark, tables_dir):
    """Longest reply chain ending at every message."""
    from mailframe.operators import graph

    return graph.reply_chain_depth(_deliveries(spark, tables_dir))


def correspondent_rank(spark, tables_dir):
    """PageRank of people in the who-mails-whom graph."""
    from mailframe.operators import graph

    return graph.correspondent_rank(_deliveries(spark, tables_dir))


def communication_communities(spark, tables_dir):
    """Communities of people who mostly write to each other."""
    from mailframe.operators import graph

    return graph.communication_communities(_deliveries(spark, tables_dir))


# --- learned models -------------------------------------------------------------------

def folder_classifier(spark, tables_dir):
    """Held-out folder predictions of a classifier trained on filed mail."""
    from mailframe.operators import learn

    _, predictions = learn.folder_classifier(_records(spark, tables_dir))
    return predictions


def reply_likelihood_model(spark, tables_dir):
    """Held-out reply probabilities of a model trained on answerable messages."""
    from mailframe.operators import learn

    _, predictions = learn.reply_likelihood_model(_deliveries(spark, tables_dir))
    return predictions


def mail_topics(spark, tables_dir):
    """The mix of topics of every message."""
    from mailframe.operators import topics

    return topics.mail_topics(_records(spark, tables_dir))


# --- people, copies and search ----------------------------------------------------------

def merge_message_copies(spark, tables_dir):
    """One row per message, with who holds its copies."""
    return copies.merge_message_copies(_records(spark, tables_dir))


def people_traffic(spark, tables_dir):
    """Mail sent and received per person, with all addresses and names taken together."""
    return people.people_traffic(_deliveries(spark, tables_dir),
                                 spark.read.parquet(tables.table_path(tables_dir, "address_book")))


def information_reach(spark, tables_dir):
    """Everyone who could have known what the heaviest broadcast sender knew at their first mail."""
    deliveries = _deliveries(spark, tables_dir)
    start = reach.default_start(deliveries)
    if start is None:
        return spark.createDataFrame([], "person string, informed_at timestamp, informed_by string")
    return reach.information_reach(deliveries, *start)


def lookalike_addresses(spark, tables_dir):
    """Mail addresses that differ by a character or two."""
    return lookalikes.lookalike_addresses(_deliveries(spark, tables_dir))


def search_mail(spark, tables_dir, words=("contract", "amendment")):
    """Every message that holds all search words, by relevance, through a stored word index."""
    location = scratch_path(spark, "word-index")
    search.build_word_index(_records(spark, tables_dir), location)
    return search.search_index(spark, location, words)


def deleted_mail_traces(spark, tables_dir):
    """Messages that a mailbox's mail quotes but the mailbox does not hold."""
    return quoted.deleted_mail_traces(_records(spark, tables_dir))


def search_term_report(spark, tables_dir):
    """Messages that each phrase of a search list finds; the subjects of stored mail are the list."""
    subjects = _deliveries(spark, tables_dir).select(F.col("subject").alias("text"))
    return phrases.search_term_report(_records(spark, tables_dir), subjects)


def review_export(spark, tables_dir, words=("contract", "amendment")):
    """Archived messages that hold all words, numbered by date, with their files packed in volumes."""
    members = archive_source.expand_archives(_archives(spark, tables_dir)).select("path", "content")
    return review.review_export(members, scratch_path(spark, "review"), words)


def thread_summary(spark, tables_dir):
    """Size, participants, time span and opening subject of every conversation thread."""
    from mailframe.operators import graph

    return graph.thread_summary(_deliveries(spark, tables_dir))


def reply_latency_by_hour(spark, tables_dir):
    """Reply pairs and approximate median and p90 response time per UTC hour of the original."""
    return replies.reply_latency_by_hour(_deliveries(spark, tables_dir))


def emails_sql_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report by SQL over the view ``emails``, from rows stored as pickled dictionaries."""
    location = write_pickled_rows(_deliveries(spark, tables_dir), scratch_path(spark, "pickled-rows"), 1000)
    return report.pickled_rows_report(spark, location)
