"""Declared schemas of the input tables.

Tables are read with these schemas instead of inferring them, so a file with a
drifted type fails at the scan instead of deep inside a job. All timestamps are
zone-less local wall-clock times (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_D = T.DoubleType()
DURATION = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shipment_activity": _schema(
        ("activity", _S), ("loadnum", _L), ("activitydatetime", _TS), ("employee", _S),
        ("activitycount", _L), ("activitycycletimeduration", DURATION), ("moderollup", _S),
        ("employeebranchid", _L), ("customerid", _L), ("employeeposition", _S),
        ("reasoncode", _S), ("isautomated", _B),
    ),
    "order_audit": _schema(
        ("entityid", _L), ("entitytypeid", _I), ("categoryid", _I), ("applicationid", _I),
        ("actiontypeid", _I), ("actionitemtypeid", _I), ("sourcesystemid", _I), ("fieldname", _S),
        ("fieldparent", _S), ("newvalue", _S), ("enteredbypartycode", _S), ("entereddate", _TS),
    ),
    "column_audit": _schema(
        ("keycolumnvalue", _S), ("tablename", _S), ("auditcolumnname", _S),
        ("auditcolumnnewvalue", _S), ("audituserid", _S), ("auditdatetime", _TS), ("audittype", _S),
    ),
    "load_problems": _schema(
        ("loadnum", _L), ("problemseqnum", _L), ("code", _S), ("entereddate", _TS),
        ("enteredby", _S), ("closeddatetime", _TS), ("closedby", _S), ("meta_load_timestamp", _TS),
    ),
    "load_problem_log": _schema(
        ("loadnum", _L), ("problemseqnum", _L), ("entereddatetime", _TS), ("enteredby", _S),
    ),
    "employee_log": _schema(
        ("empcode", _S), ("branchcode", _S), ("startdate", _TS), ("enddate", _TS),
    ),
    "load_books": _schema(
        ("loadnum", _L), ("bookeddate", _TS), ("bookedby", _S), ("bounced", _B),
        ("bounceddate", _TS), ("bouncedby", _S), ("bouncedcode", _S), ("driverinfodate", _TS),
        ("driverinfoby", _S), ("updateddate", _TS), ("entereddate", _TS),
    ),
    "load_match": _schema(("loadnum", _L), ("carrierrep", _S)),
    "load_list": _schema(("loadnum", _L), ("sourceasofts", _TS)),
    "order_list": _schema(("ordernum", _L), ("loadnum", _L)),
    "dim_branch": _schema(
        ("branchid", _L), ("branchcode", _S), ("branchname", _S), ("city", _S), ("state", _S),
        ("country", _S), ("postalcode", _S), ("primarybusinesslineid", _I), ("branchsubregion1", _S),
    ),
    "dim_zip": _schema(("zipcode", _S), ("state", _S), ("timezoneutcoffset", _D)),
    "credit_feed": _schema(
        ("creditid", _L), ("version", _L), ("operation", _S), ("activity", _S), ("loadnum", _L),
        ("activitydatetime", _TS), ("employee", _S), ("activitycount", _L),
        ("activitycycletimeduration", DURATION), ("employeebranchid", _L), ("isautomated", _B),
        ("changedat", _TS), ("arrivedat", _TS),
    ),
    "audit_feed": _schema(
        ("changeid", _L), ("entityid", _L), ("entitytypeid", _I), ("categoryid", _I), ("applicationid", _I),
        ("actiontypeid", _I), ("actionitemtypeid", _I), ("sourcesystemid", _I), ("fieldname", _S),
        ("fieldparent", _S), ("newvalue", _S), ("enteredbypartycode", _S), ("entereddate", _TS),
        ("arrivedat", _TS),
    ),
    "booking_versions": _schema(
        ("loadnum", _L), ("version", _L), ("changedat", _TS), ("bookeddate", _TS), ("bookedby", _S),
        ("bounced", _B), ("bouncedcode", _S), ("driverinfodate", _TS),
    ),
}

# Tables of deliveries: the same change may arrive more than once, late and out of order.
FEEDS = ("credit_feed", "audit_feed", "booking_versions")
TABLES = tuple(name for name in SCHEMAS if name not in FEEDS)
