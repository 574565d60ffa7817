"""Staff sessions: token validity audit, login ingestion and bulk revocation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.rules import utc_wall
from lendspark.sources.tables import Tables

AUDIT_NOW = dt.datetime(2026, 1, 15, 12, 0, 0)


def session_status(t: Tables, now: dt.datetime = AUDIT_NOW) -> DataFrame:
    """Per session: would its token be accepted at ``now`` (UTC), and if not the first reason why."""
    admins = t.admins.select("admin_id", "username", "role", F.col("is_active").alias("admin_active"),
                             F.lit(True).alias("_known"))
    s = t.admin_sessions.join(admins, "admin_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_admin"))
              .when(~F.col("is_active"), F.lit("session_revoked"))
              .when(~F.col("admin_active"), F.lit("account_inactive"))
              .when(F.col("expires_at") < F.lit(now).cast("timestamp_ntz"), F.lit("expired")))
    return s.select("session_id", "admin_id", "username", "role", reason.isNull().alias("is_valid"),
                    reason.alias("reason"))


def record_logins(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Ingest sessions as logins: (admin_id, sessions, last_login) and the updated admins table.

    last_login becomes the latest session start (UTC wall clock) for active accounts with sessions;
    inactive accounts and accounts without sessions keep the stored value.
    """
    per = (t.admin_sessions.groupBy("admin_id")
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.max(utc_wall(F.col("created_at"))).alias("_latest")))
    j = t.admins.join(per, "admin_id", "left")
    last = F.when(F.col("is_active") & F.col("_latest").isNotNull(), F.col("_latest")).otherwise(F.col("last_login"))
    out = j.select("admin_id", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                   last.cast("timestamp_ntz").alias("last_login"))
    admins = (t.admins.drop("last_login").join(out.select("admin_id", "last_login"), "admin_id", "left")
              .select(*t.admins.columns))
    return out, admins


def revoke_sessions(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Deactivate every session whose token belongs to an inactive account.

    Returns the sessions that change (active -> inactive, known admin) and the new sessions table.
    """
    known = t.admins.select("admin_id", "is_active").withColumnRenamed("is_active", "admin_active")
    s = t.admin_sessions.join(known, "admin_id", "left")
    tokens = s.filter(~F.col("admin_active")).select("token_hash").distinct().withColumn("_revoke", F.lit(True))
    marked = s.join(tokens, "token_hash", "left")
    revoke = F.coalesce(F.col("_revoke"), F.lit(False))
    changed = marked.filter(revoke & F.col("is_active") & F.col("admin_active").isNotNull()).select(
        "session_id", "admin_id", "token_hash")
    new_sessions = marked.withColumn("is_active", F.when(revoke, F.lit(False)).otherwise(F.col("is_active"))) \
        .select(*t.admin_sessions.columns)
    return changed, new_sessions


def trace_requests(t: Tables) -> DataFrame:
    """The session each write request was made under: the latest login of its account still live on arrival.

    ``session_id`` is NULL for a request made without a live session. A session is laid out over the hours it
    was live in, and a request looks only at its account's sessions of its own hour, so an account's whole
    history is never paired with its requests. Hours before the first and after the last request are left out, so a
    session that never expires costs no more than the log is long.
    """
    def hour(wall: Column) -> Column:
        return F.datediff(wall, F.lit("1970-01-01").cast("date")) * 24 + F.hour(wall)

    requests = t.requests.select("seq", "admin_id", "route", "received_at")
    arrived = requests.select("seq", "admin_id", utc_wall(F.col("received_at")).alias("at")).withColumn("hour", hour(F.col("at")))
    first, last = arrived.agg(F.coalesce(F.min("hour"), F.lit(0)), F.coalesce(F.max("hour"), F.lit(0))).first()
    start, end = utc_wall(F.col("created_at")), F.col("expires_at")
    live = (t.admin_sessions.select("session_id", "admin_id", start.alias("start"), end.alias("end"), (-F.unix_micros("created_at")).alias("age"))
            .withColumn("from", F.greatest(hour(F.col("start")), F.lit(first))).withColumn("to", F.least(hour(F.col("end")), F.lit(last)))
            .where("start <= end and `from` <= `to`").withColumn("hour", F.explode(F.sequence("from", "to"))))
    found = (arrived.join(live, ["admin_id", "hour"]).where("at between start and end")
             .groupBy("seq").agg(F.min(F.struct("age", "session_id")).alias("latest")))
    return requests.join(found, "seq", "left").select("seq", "admin_id", "route", "received_at", F.col("latest.session_id").alias("session_id"))
