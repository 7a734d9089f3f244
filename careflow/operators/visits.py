"""Roll encounters up into visits.

A visit row is ``(encounter_id, patient, encounterclass, visit_start_date,
visit_end_date)``. Classes fall in three case-sensitive groups: inpatient
(IP), emergency (ER: 'emergency', 'urgent') and outpatient (OP:
'ambulatory', 'wellness', 'outpatient'). The groups are parameters; the
defaults follow the records' own labelling, in which 'urgentcare' and
'hospice' form no visit.

Inpatient stays chain into episodes: a stay joins the current episode when
it starts at or before 00:00 UTC of the day after the latest stop date seen so
far. Every per-patient ordered computation runs through the day-bucketed scans
of ``careflow.functions.scan``, so a patient with a large share of all stays
never lands in a single task. Smallest ids are string minima ('10' < '9').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.numbering import dense_number
from careflow.functions.scan import neighbor_values, running_aggregates
from careflow.functions.time import date_midnight, utc_date, utc_day_number, utc_hour_number
from careflow.session import materialize

IP_CLASSES = ("inpatient",)
ER_CLASSES = ("emergency", "urgent")
OP_CLASSES = ("ambulatory", "wellness", "outpatient")

VISIT_COLUMNS = ["encounter_id", "patient", "encounterclass", "visit_start_date", "visit_end_date"]


def inpatient_stays(enc: DataFrame, classes: Sequence[str] = IP_CLASSES) -> DataFrame:
    """Inpatient rows with a patient and a well-ordered span; repeats kept.

    A stay without a stop, or stopping before it starts, cannot be placed on
    the timeline and is left out rather than shifting every later event.
    """
    return (enc.filter(F.col("encounterclass").isin(list(classes))
                       & F.col("patient").isNotNull() & F.col("start").isNotNull()
                       & F.col("stop").isNotNull() & (F.col("stop") >= F.col("start")))
            .select("id", "patient", "encounterclass", "start", "stop"))


def _closing_instant(stop_col: str = "stop"):
    """00:00 UTC of the day after the stop date: when a stay stops blocking a chain."""
    return date_midnight(F.date_add(utc_date(stop_col), 1))


def stay_boundary_events(enc: DataFrame, classes: Sequence[str] = IP_CLASSES) -> DataFrame:
    """Two events per stay: an opening at its start with its rank among the
    patient's stays ordered by (start, stop), and a closing at 00:00 UTC of the
    day after its stop date with no rank."""
    stays = inpatient_stays(enc, classes)
    ranked = running_aggregates(
        stays, ["patient", "encounterclass"], utc_day_number("start"),
        [F.col("start").asc(), F.col("stop").asc()], [("count", None, "start_ordinal")])
    events = ranked.select(
        "patient", "encounterclass",
        F.inline(F.array(
            F.struct(F.col("start").alias("event_date"), F.lit(-1).alias("event_type"),
                     F.col("start_ordinal").cast("long").alias("start_ordinal")),
            F.struct(_closing_instant().alias("event_date"), F.lit(1).alias("event_type"),
                     F.lit(None).cast("long").alias("start_ordinal")))))
    return events


def stay_running_ordinals(events: DataFrame) -> DataFrame:
    """Order each patient's stay events by (date, type, rank) and add the
    running maximum opening rank and the event's position ``overall_ord``.
    An event with ``2 * start_ordinal == overall_ord`` leaves no stay open."""
    order = [F.col("event_date").asc(), F.col("event_type").asc(), F.col("opening_rank").asc()]
    out = running_aggregates(
        events.withColumnRenamed("start_ordinal", "opening_rank"),
        ["patient", "encounterclass"], utc_day_number("event_date"), order,
        [("max", "opening_rank", "start_ordinal"), ("count", None, "overall_ord")])
    return out.select("patient", "encounterclass", "event_date", "event_type",
                      F.col("start_ordinal").cast("long"), F.col("overall_ord").cast("long"))


def stays_with_episodes(enc: DataFrame, classes: Sequence[str] = IP_CLASSES) -> DataFrame:
    """Stays with ``episode_no``: the running count of stays that open a new
    episode along the patient's timeline (gaps and islands).

    Repeated stays change nothing, so they collapse first; that also makes
    the order (start, stop, id) total, which the two scans rely on to see
    the rows in the same order."""
    stays = inpatient_stays(enc, classes).distinct().withColumn("__closes", _closing_instant())
    keys = ["patient", "encounterclass"]
    order = [F.col("start").asc(), F.col("stop").asc(), F.col("id").asc()]
    bucket = utc_day_number("start")
    reach = running_aggregates(stays, keys, bucket, order, [("max", "__closes", "__reach")],
                               inclusive=False)
    flagged = reach.withColumn(
        "__opens", F.when(F.col("__reach").isNull() | (F.col("start") > F.col("__reach")), 1).otherwise(0))
    numbered = running_aggregates(flagged, keys, bucket, order, [("sum", "__opens", "episode_no")])
    return numbered.drop("__closes", "__reach", "__opens")


def stay_episode_ends(enc: DataFrame, classes: Sequence[str] = IP_CLASSES) -> DataFrame:
    """End date (latest UTC stop date) of each episode of chained stays."""
    episodes = stays_with_episodes(enc, classes)
    return (episodes.groupBy("patient", "encounterclass", "episode_no")
            .agg(F.max(utc_date("stop")).alias("episode_end_date"))
            .select("patient", "encounterclass", "episode_end_date"))


def inpatient_episodes(enc: DataFrame, classes: Sequence[str] = IP_CLASSES) -> DataFrame:
    """Collapsed inpatient visits: one row per episode, each stay in its own
    episode, from the earliest start to the latest stop date."""
    episodes = stays_with_episodes(enc, classes)
    return (episodes.groupBy("patient", "encounterclass", "episode_no")
            .agg(F.min("id").alias("encounter_id"), F.min("start").alias("visit_start_date"),
                 F.max(utc_date("stop")).alias("visit_end_date"))
            .select(*VISIT_COLUMNS))


def inpatient_readmission(enc: DataFrame, days: int = 30, classes: Sequence[str] = IP_CLASSES) -> DataFrame:
    """30-day readmission between inpatient episodes.

    Chained stays form one admission, so a transfer or an overnight return
    does not count as a readmission. An episode is labelled 1 when the
    patient's next episode starts less than ``days`` days after this
    episode's last stop.
    """
    stays = stays_with_episodes(enc, classes)
    keys = ["patient", "encounterclass"]
    episodes = stays.groupBy(*keys, "episode_no").agg(
        F.min("id").alias("encounter_id"), F.min("start").alias("episode_start"),
        F.max("stop").alias("episode_stop"))
    nxt = neighbor_values(episodes, keys, utc_day_number("episode_start"), ["episode_start", "episode_no"],
                          ["episode_start"], "next", prefix="next_")
    gap = F.unix_micros("next_episode_start") - F.unix_micros("episode_stop")
    label = F.when(F.col("next_episode_start").isNotNull() & (gap < F.lit(days * 86400 * 1_000_000)), 1).otherwise(0)
    return nxt.select("encounter_id", "patient", "episode_start", "episode_stop", label.cast("int").alias("readmit_30d"))


def stay_end_assignment(enc: DataFrame, classes: Sequence[str] = IP_CLASSES) -> DataFrame:
    """Forward as-of match of each distinct stay start to the earliest episode
    end date of its patient whose 00:00 UTC instant is at or after the start.

    Episodes come from the same stays, so the match is local: every earlier
    episode ends before the stay's episode begins, its own episode qualifies
    unless the stay starts after 00:00 on the episode's last day, and then
    the next episode (which starts after that day) does. So each start takes
    its own episode's end or the next one's, found with a neighbour scan over
    the episode table and one equi-join; a start in the last episode with no
    qualifying end drops out. The stays with their episode numbers feed two
    branches, so they are materialised once instead of recomputing both
    scans per branch.
    """
    stays = materialize(stays_with_episodes(enc, classes))
    keys = ["patient", "encounterclass"]
    episodes = stays.groupBy(*keys, "episode_no").agg(F.max(utc_date("stop")).alias("__end"))
    episodes = neighbor_values(episodes, keys, F.unix_date("__end").cast("long"), ["episode_no"], ["__end"],
                               "next", prefix="__next")
    starts = stays.groupBy(*keys, "start", "episode_no").agg(F.min("id").alias("encounter_id"))
    joined = starts.join(episodes, on=[*keys, "episode_no"], how="inner")
    end = F.when(date_midnight("__end") >= F.col("start"), F.col("__end")).otherwise(F.col("__next__end"))
    return (joined.select("encounter_id", *keys, F.col("start").alias("visit_start_date"),
                          end.alias("visit_end_date"))
            .filter(F.col("visit_end_date").isNotNull()))


def inpatient_visits(enc: DataFrame, classes: Sequence[str] = IP_CLASSES,
                     collapse: bool = False) -> DataFrame:
    """Inpatient visit rows.

    Default: one row per distinct (encounter_id, patient, class, end) of
    ``stay_end_assignment`` with its earliest start; chained stays are not
    merged. ``collapse=True`` gives one row per episode instead.
    """
    if collapse:
        return inpatient_episodes(enc, classes)
    assigned = stay_end_assignment(enc, classes)
    return (assigned.groupBy("encounter_id", "patient", "encounterclass", "visit_end_date")
            .agg(F.min("visit_start_date").alias("visit_start_date"))
            .select(*VISIT_COLUMNS))


def emergency_same_start_pairs(enc: DataFrame, classes: Sequence[str] = ER_CLASSES) -> DataFrame:
    """Every ordered pair of emergency rows sharing patient, class and start,
    each row paired with itself too: the left id and the right stop.

    This is the pairing the emergency roll-up is defined by; its output grows
    with the square of each tie group, so ``emergency_visits`` computes the
    visits with one aggregate instead and nothing else builds on this.
    """
    rows = (enc.filter(F.col("encounterclass").isin(list(classes)) & F.col("patient").isNotNull()
                       & F.col("start").isNotNull())
            .select("id", "patient", "encounterclass", "start", "stop"))
    left = rows.select(F.col("id").alias("encounter_id"), "patient", "encounterclass",
                       F.col("start").alias("visit_start_date"))
    right = rows.select("patient", "encounterclass", F.col("start").alias("visit_start_date"),
                        F.col("stop").alias("visit_end_date"))
    return left.join(right, on=["patient", "encounterclass", "visit_start_date"], how="inner").select(
        *VISIT_COLUMNS)


def emergency_visits(enc: DataFrame, classes: Sequence[str] = ER_CLASSES) -> DataFrame:
    """One visit per emergency (patient, class, start): smallest id, latest stop."""
    rows = enc.filter(F.col("encounterclass").isin(list(classes)) & F.col("patient").isNotNull()
                      & F.col("start").isNotNull())
    return (rows.groupBy("patient", "encounterclass", F.col("start").alias("visit_start_date"))
            .agg(F.min("id").alias("encounter_id"), F.max("stop").alias("visit_end_date"))
            .select(*VISIT_COLUMNS))


def outpatient_distinct(enc: DataFrame, classes: Sequence[str] = OP_CLASSES) -> DataFrame:
    """One row per outpatient (patient, class, start, stop), NULL a value of
    its own, keeping the smallest id."""
    rows = enc.filter(F.col("encounterclass").isin(list(classes)))
    return (rows.groupBy("patient", "encounterclass", F.col("start").alias("visit_start_date"),
                         F.col("stop").alias("visit_end_date"))
            .agg(F.min("id").alias("encounter_id"))
            .select(*VISIT_COLUMNS))


def outpatient_visits(enc: DataFrame, classes: Sequence[str] = OP_CLASSES) -> DataFrame:
    """One visit per outpatient (patient, class, start): smallest id, latest
    stop. NULL patient or start forms its own group."""
    rows = enc.filter(F.col("encounterclass").isin(list(classes)))
    return (rows.groupBy("patient", "encounterclass", F.col("start").alias("visit_start_date"))
            .agg(F.min("id").alias("encounter_id"), F.max("stop").alias("visit_end_date"))
            .select(*VISIT_COLUMNS))


def all_visits(enc: DataFrame, ip_classes: Sequence[str] = IP_CLASSES,
               er_classes: Sequence[str] = ER_CLASSES,
               op_classes: Sequence[str] = OP_CLASSES) -> DataFrame:
    """Bag union of inpatient, emergency and outpatient visits, numbered
    1..N as ``visit_occurrence_id`` by (patient, start, class, encounter id)
    with NULLs first. Inpatient end dates widen to 00:00 UTC timestamps.

    The numbering is distributed (``careflow.functions.numbering``) and the
    end is a final tie-break, so ids depend only on the data.
    """
    ip = inpatient_visits(enc, ip_classes).withColumn("visit_end_date", date_midnight("visit_end_date"))
    union = ip.unionByName(emergency_visits(enc, er_classes)).unionByName(outpatient_visits(enc, op_classes))
    order = [F.col(c).asc_nulls_first() for c in
             ("patient", "visit_start_date", "encounterclass", "encounter_id", "visit_end_date")]
    numbered = dense_number(union, order, out="visit_occurrence_id")
    return numbered.select("visit_occurrence_id", *VISIT_COLUMNS)


def _class_group(col: str, ip: Sequence[str], er: Sequence[str], op: Sequence[str]):
    c = F.col(col)
    return (F.when(c.isin(list(ip)), "IP").when(c.isin(list(er)), "ER")
            .when(c.isin(list(op)), "OP"))


def encounter_visit_candidates(enc: DataFrame, visits: DataFrame,
                               ip_classes: Sequence[str] = IP_CLASSES,
                               er_classes: Sequence[str] = ER_CLASSES,
                               op_classes: Sequence[str] = OP_CLASSES) -> DataFrame:
    """Interval join: every encounter row with every visit of its patient
    whose span contains its start, with eligibility and priority.

    Each visit is listed once per time bucket it spans and encounters are
    joined on (patient, bucket of their start), so the equi-join key spreads a
    long history over many tasks and only visits sharing the encounter's
    bucket are compared. Visits of at most a day (emergency and outpatient
    visits, short stays) use hour buckets, longer ones day buckets, so a
    patient with many visits a day is compared hour by hour.

    Long stays of a busy patient pair with thousands of encounters each, so a
    few megabytes can make billions of rows. Both sides are therefore dealt to
    a fixed number of tasks, which adaptive execution doesn't merge for being
    small.
    """
    hour_micros = 3_600_000_000
    tasks = int(enc.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = (enc.filter(F.col("patient").isNotNull() & F.col("start").isNotNull())
         .select(F.col("id").alias("encounter_id"), "patient", "encounterclass", "start", "stop",
                 _class_group("encounterclass", ip_classes, er_classes, op_classes).alias("__eg"),
                 utc_day_number("start").alias("__day"), utc_hour_number("start").alias("__hour")))
    v = (visits.filter(F.col("patient").isNotNull() & F.col("visit_start_date").isNotNull()
                       & F.col("visit_end_date").isNotNull()
                       & (F.col("visit_end_date") >= F.col("visit_start_date")))
         .select(F.col("patient").alias("__vpatient"), "visit_occurrence_id",
                 F.col("encounterclass").alias("visit_class"), "visit_start_date", "visit_end_date",
                 _class_group("encounterclass", ip_classes, er_classes, op_classes).alias("__vg")))
    span = F.unix_micros("visit_end_date") - F.unix_micros("visit_start_date")
    short = v.filter(span <= F.lit(24 * hour_micros)).select(
        "*", F.explode(F.sequence(utc_hour_number("visit_start_date"),
                                  utc_hour_number("visit_end_date"))).alias("__vb"))
    long = v.filter(span > F.lit(24 * hour_micros)).select(
        "*", F.explode(F.sequence(utc_day_number("visit_start_date"),
                                  utc_day_number("visit_end_date"))).alias("__vb"))

    def contained(side, bucket_col):
        left = e.repartition(tasks, "patient", bucket_col)
        side = side.repartition(tasks, "__vpatient", "__vb")
        return left.join(side, (left["patient"] == side["__vpatient"]) & (left[bucket_col] == side["__vb"])
                         & (side["visit_start_date"] <= left["start"]) & (left["start"] <= side["visit_end_date"]),
                         "inner").drop("__vb")

    joined = contained(short, "__hour").unionByName(contained(long, "__day"))
    eg, vg = F.col("__eg"), F.col("__vg")
    vs, st = F.col("visit_start_date"), F.col("start")
    priority = (F.when((eg == "IP") & (vg == "IP"), 1)
                .when((eg == "ER") & (vg == "IP") & (vs < st), 1)
                .when((eg == "ER") & (vg == "ER") & (vs == st), 2)
                .when((eg == "OP") & (vg == "IP"), 1)
                .when((eg == "OP") & (vg == "OP"), 2)
                .otherwise(99))
    out = joined.withColumn("priority", priority.cast("int"))
    return out.select(
        "encounter_id", "patient", "encounterclass", "start", "stop", "visit_occurrence_id",
        "visit_class", "visit_start_date", "visit_end_date",
        F.when(F.col("priority") < 99, F.col("visit_occurrence_id")).cast("long").alias("visit_occurrence_id_new"),
        "priority")


def final_visit_ids(candidates: DataFrame) -> DataFrame:
    """One visit per encounter id: the candidate with the lowest priority,
    then the lowest visit id; NULL when the best is ineligible. One partial
    aggregate, so a large group of NULL ids is combined before the shuffle."""
    best = candidates.groupBy("encounter_id").agg(
        F.min(F.struct("priority", "visit_occurrence_id", "visit_occurrence_id_new")).alias("__best"))
    return best.select("encounter_id", F.col("__best.visit_occurrence_id_new").alias("visit_occurrence_id_new"))


def visit_of_encounters(enc: DataFrame, visits: DataFrame, ip_classes: Sequence[str] = IP_CLASSES,
                        er_classes: Sequence[str] = ER_CLASSES, op_classes: Sequence[str] = OP_CLASSES) -> DataFrame:
    """The visit of each encounter id, as ``final_visit_ids`` chooses it, without
    listing the candidates.

    Visit ids rise with the visits' starts. So among a patient's visits that
    end at or after an encounter's start, the one with the smallest id started
    first; if it holds the encounter, it is the choice, and if it doesn't, none
    does. One backward scan over visit ends and encounter starts carries that
    smallest id for each kind of visit.
    """
    group = _class_group("encounterclass", ip_classes, er_classes, op_classes)
    asked = (enc.filter(F.col("patient").isNotNull() & F.col("start").isNotNull())
             .select("patient", F.col("start").alias("at"), F.col("id").alias("encounter_id"), group.alias("kind")))
    ended = (visits.filter(F.col("patient").isNotNull() & (F.col("visit_end_date") >= F.col("visit_start_date")))
             .select("patient", "visit_start_date", "visit_end_date", group.alias("kind"),
                     F.struct("visit_occurrence_id", "visit_start_date").alias("visit")))
    none = F.lit(None).cast("struct<visit_occurrence_id:bigint,visit_start_date:timestamp>")
    of_kind = {"any_visit": F.col("visit"), "ip_visit": F.when(F.col("kind") == "IP", F.col("visit")),
               "op_visit": F.when(F.col("kind") == "OP", F.col("visit"))}
    timeline = ended.select("patient", F.col("visit_end_date").alias("at"), F.lit(None).cast("string").alias("encounter_id"),
                            "kind", F.lit(False).alias("asked"), *[v.alias(name) for name, v in of_kind.items()])
    timeline = timeline.unionByName(asked.withColumn("asked", F.lit(True)).select(
        "*", *[none.alias(name) for name in of_kind]))
    # Visits that end as the encounter starts still hold it, so they come first.
    held = running_aggregates(timeline, ["patient"], utc_day_number("at"), [F.col("at").desc(), F.col("asked")],
                              [("min", name, f"least_{name}") for name in of_kind], bucket_descending=True)
    same_start = ended.filter(F.col("kind") == "ER").groupBy("patient", F.col("visit_start_date").alias("at")).agg(
        F.min("visit.visit_occurrence_id").alias("er_visit"))

    def holds(name: str, strictly: bool = False):
        begun = F.col(f"least_{name}.visit_start_date")
        return begun < F.col("at") if strictly else begun <= F.col("at")

    kind = F.col("kind")

    def ranked(priority: int, visit):
        return F.struct(F.lit(priority).alias("priority"), visit.cast("long").alias("visit"))

    def of(name: str, priority: int):
        return ranked(priority, F.col(f"least_{name}.visit_occurrence_id"))

    # NULL where no visit that began earlier and is still open is eligible.
    open_visit = (F.when(kind.isin("IP", "OP") & holds("ip_visit"), of("ip_visit", 1))
                  .when((kind == "ER") & holds("ip_visit", strictly=True), of("ip_visit", 1))
                  .when((kind == "OP") & holds("op_visit"), of("op_visit", 2)))
    # Only emergency encounters without such a visit are looked up by their start, and each row carries just its choice.
    found = held.filter(F.col("asked") & holds("any_visit")).select(
        "encounter_id", open_visit.alias("choice"), F.when((kind == "ER") & open_visit.isNull(), F.col("patient")).alias("patient"),
        "at")
    choice = F.coalesce("choice", F.when(F.col("er_visit").isNotNull(), ranked(2, F.col("er_visit"))),
                        ranked(99, F.lit(None)))
    looked_up = found.filter("patient IS NOT NULL").join(same_start, ["patient", "at"], "left")
    rest = found.filter("patient IS NULL").withColumn("er_visit", F.lit(None).cast("long"))
    return looked_up.unionByName(rest).groupBy("encounter_id").agg(F.min(choice).alias("best")).select(
        "encounter_id", F.col("best.visit").alias("visit_occurrence_id_new"))


# DuckDB SQL stating the same results for the visit queries, over views named after the tables.
_ENC = """enc AS (
  SELECT id, CAST(start AS TIMESTAMP) AS start, CAST(stop AS TIMESTAMP) AS stop, patient, encounterclass
  FROM encounters)"""

_STAYS = _ENC + """,
stays AS (
  SELECT * FROM enc WHERE encounterclass = 'inpatient' AND patient IS NOT NULL AND start IS NOT NULL
    AND stop IS NOT NULL AND stop >= start)"""

STAY_BOUNDARY_EVENTS_SQL = "WITH " + _STAYS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY patient, encounterclass ORDER BY start, stop) AS rk FROM stays)
SELECT patient, encounterclass, start AS event_date, -1 AS event_type, CAST(rk AS BIGINT) AS start_ordinal FROM ranked
UNION ALL
SELECT patient, encounterclass, CAST(CAST(stop AS DATE) + 1 AS TIMESTAMP), 1, CAST(NULL AS BIGINT) FROM ranked
"""

STAY_RUNNING_ORDINALS_SQL = "WITH ev AS (" + STAY_BOUNDARY_EVENTS_SQL + """)
SELECT patient, encounterclass, event_date, event_type,
  CAST(max(start_ordinal) OVER w AS BIGINT) AS start_ordinal,
  CAST(row_number() OVER w AS BIGINT) AS overall_ord
FROM ev
WINDOW w AS (PARTITION BY patient, encounterclass ORDER BY event_date, event_type, start_ordinal NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_EPISODES = _STAYS + """,
reach AS (
  SELECT *, max(CAST(CAST(stop AS DATE) + 1 AS TIMESTAMP)) OVER (
      PARTITION BY patient, encounterclass ORDER BY start, stop, id NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_reach
  FROM (SELECT DISTINCT * FROM stays)),
numbered AS (
  SELECT *, sum(CASE WHEN prev_reach IS NULL OR start > prev_reach THEN 1 ELSE 0 END) OVER (
      PARTITION BY patient, encounterclass ORDER BY start, stop, id NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
  FROM reach),
episodes AS (
  SELECT patient, encounterclass, episode_no, min(id) AS encounter_id, min(start) AS visit_start_date,
         max(CAST(stop AS DATE)) AS episode_end_date
  FROM numbered GROUP BY patient, encounterclass, episode_no)"""

STAY_EPISODE_ENDS_SQL = "WITH " + _EPISODES + """
SELECT patient, encounterclass, episode_end_date FROM episodes
"""

INPATIENT_EPISODES_SQL = "WITH " + _EPISODES + """
SELECT encounter_id, patient, encounterclass, visit_start_date, episode_end_date AS visit_end_date FROM episodes
"""

INPATIENT_READMISSION_SQL = "WITH " + _STAYS + """,
reach AS (
  SELECT *, max(CAST(CAST(stop AS DATE) + 1 AS TIMESTAMP)) OVER (
      PARTITION BY patient, encounterclass ORDER BY start, stop, id NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_reach
  FROM (SELECT DISTINCT * FROM stays)),
numbered AS (
  SELECT *, sum(CASE WHEN prev_reach IS NULL OR start > prev_reach THEN 1 ELSE 0 END) OVER (
      PARTITION BY patient, encounterclass ORDER BY start, stop, id NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
  FROM reach),
ep AS (
  SELECT min(id) AS encounter_id, patient, encounterclass, min(start) AS episode_start, max(stop) AS episode_stop
  FROM numbered GROUP BY patient, encounterclass, episode_no),
nx AS (SELECT *, lead(episode_start) OVER (PARTITION BY patient, encounterclass ORDER BY episode_start) AS nxt FROM ep)
SELECT encounter_id, patient, episode_start, episode_stop,
       CAST(CASE WHEN nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(episode_stop) < 2592000000000 THEN 1 ELSE 0 END
            AS INTEGER) AS readmit_30d
FROM nx
"""

_ASSIGNED = _EPISODES + """,
starts AS (SELECT patient, encounterclass, start, min(id) AS encounter_id FROM stays GROUP BY 1, 2, 3),
assigned AS (
  SELECT s.encounter_id, s.patient, s.encounterclass, s.start AS visit_start_date,
         min(e.episode_end_date) AS visit_end_date
  FROM starts s JOIN episodes e
    ON s.patient = e.patient AND s.encounterclass = e.encounterclass
   AND CAST(e.episode_end_date AS TIMESTAMP) >= s.start
  GROUP BY 1, 2, 3, 4)"""

STAY_END_ASSIGNMENT_SQL = "WITH " + _ASSIGNED + """
SELECT * FROM assigned
"""

_IP_VISITS = _ASSIGNED + """,
ip_visits AS (
  SELECT encounter_id, patient, encounterclass, min(visit_start_date) AS visit_start_date, visit_end_date
  FROM assigned GROUP BY encounter_id, patient, encounterclass, visit_end_date)"""

INPATIENT_VISITS_SQL = "WITH " + _IP_VISITS + """
SELECT * FROM ip_visits
"""

EMERGENCY_SAME_START_PAIRS_SQL = "WITH " + _ENC + """,
er AS (SELECT * FROM enc WHERE encounterclass IN ('emergency', 'urgent')
       AND patient IS NOT NULL AND start IS NOT NULL)
SELECT a.id AS encounter_id, a.patient, a.encounterclass, a.start AS visit_start_date, b.stop AS visit_end_date
FROM er a JOIN er b ON a.patient = b.patient AND a.encounterclass = b.encounterclass AND a.start = b.start
"""

_ER_VISITS = """er_visits AS (
  SELECT min(id) AS encounter_id, patient, encounterclass, start AS visit_start_date, max(stop) AS visit_end_date
  FROM enc WHERE encounterclass IN ('emergency', 'urgent') AND patient IS NOT NULL AND start IS NOT NULL
  GROUP BY patient, encounterclass, start)"""

_OP_VISITS = """op_visits AS (
  SELECT min(id) AS encounter_id, patient, encounterclass, start AS visit_start_date, max(stop) AS visit_end_date
  FROM enc WHERE encounterclass IN ('ambulatory', 'wellness', 'outpatient')
  GROUP BY patient, encounterclass, start)"""

EMERGENCY_VISITS_SQL = "WITH " + _ENC + ",\n" + _ER_VISITS + "\nSELECT * FROM er_visits\n"

OUTPATIENT_VISITS_SQL = "WITH " + _ENC + ",\n" + _OP_VISITS + "\nSELECT * FROM op_visits\n"

OUTPATIENT_DISTINCT_SQL = "WITH " + _ENC + """
SELECT min(id) AS encounter_id, patient, encounterclass, start AS visit_start_date, stop AS visit_end_date
FROM enc WHERE encounterclass IN ('ambulatory', 'wellness', 'outpatient')
GROUP BY patient, encounterclass, start, stop
"""

_ALL_VISITS = _IP_VISITS + ",\n" + _ER_VISITS + ",\n" + _OP_VISITS + """,
unioned AS (
  SELECT encounter_id, patient, encounterclass, visit_start_date, CAST(visit_end_date AS TIMESTAMP) AS visit_end_date
  FROM ip_visits
  UNION ALL SELECT * FROM er_visits
  UNION ALL SELECT * FROM op_visits),
all_visits AS (
  SELECT CAST(row_number() OVER (ORDER BY patient NULLS FIRST, visit_start_date NULLS FIRST,
         encounterclass NULLS FIRST, encounter_id NULLS FIRST, visit_end_date NULLS FIRST) AS BIGINT)
         AS visit_occurrence_id, *
  FROM unioned)"""

ALL_VISITS_SQL = "WITH " + _ALL_VISITS + "\nSELECT * FROM all_visits\n"

_CANDIDATES = _ALL_VISITS + """,
grouped AS (
  SELECT e.id AS encounter_id, e.patient, e.encounterclass, e.start, e.stop, v.visit_occurrence_id,
         v.encounterclass AS visit_class, v.visit_start_date, v.visit_end_date,
         CASE WHEN e.encounterclass = 'inpatient' THEN 'IP'
              WHEN e.encounterclass IN ('emergency', 'urgent') THEN 'ER'
              WHEN e.encounterclass IN ('ambulatory', 'wellness', 'outpatient') THEN 'OP' END AS eg,
         CASE WHEN v.encounterclass = 'inpatient' THEN 'IP'
              WHEN v.encounterclass IN ('emergency', 'urgent') THEN 'ER'
              WHEN v.encounterclass IN ('ambulatory', 'wellness', 'outpatient') THEN 'OP' END AS vg
  FROM enc e JOIN all_visits v ON e.patient = v.patient
   AND e.start BETWEEN v.visit_start_date AND v.visit_end_date),
candidates AS (
  SELECT encounter_id, patient, encounterclass, start, stop, visit_occurrence_id, visit_class,
         visit_start_date, visit_end_date,
         CASE WHEN p < 99 THEN visit_occurrence_id END AS visit_occurrence_id_new, CAST(p AS INTEGER) AS priority
  FROM (SELECT *, CASE WHEN eg = 'IP' AND vg = 'IP' THEN 1
                       WHEN eg = 'ER' AND vg = 'IP' AND visit_start_date < start THEN 1
                       WHEN eg = 'ER' AND vg = 'ER' AND visit_start_date = start THEN 2
                       WHEN eg = 'OP' AND vg = 'IP' THEN 1
                       WHEN eg = 'OP' AND vg = 'OP' THEN 2
                       ELSE 99 END AS p FROM grouped))"""

ENCOUNTER_VISIT_CANDIDATES_SQL = "WITH " + _CANDIDATES + "\nSELECT * FROM candidates\n"

_FINAL_IDS = _CANDIDATES + """,
final_ids AS (
  SELECT encounter_id, visit_occurrence_id_new FROM (
    SELECT encounter_id, visit_occurrence_id_new,
           row_number() OVER (PARTITION BY encounter_id ORDER BY priority, visit_occurrence_id) AS rn
    FROM candidates) WHERE rn = 1)"""

FINAL_VISIT_IDS_SQL = "WITH " + _FINAL_IDS + "\nSELECT * FROM final_ids\n"
