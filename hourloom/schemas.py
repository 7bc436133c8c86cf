"""Declared schemas, canonical column names and export labels."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 assignment-sheet columns the reports read, in sheet order.
PROJECT_COLUMNS = [
    "project_batch", "month", "client_source", "start_date", "completion_date",
    "tool_type", "industry_type", "project", "dl", "pdl", "worker_id", "full_name",
    "resource_type", "resource_allocation", "work_type", "effective_hours",
    "final_hours", "bonus", "penalty", "billing_hours", "accuracy",
]

# The five hour measures of an assignment.
MEASURE_COLUMNS = ["effective_hours", "final_hours", "bonus", "penalty", "billing_hours"]

# The twelve minute columns of the time-log form, in form order.
MINUTE_COLUMNS = [
    "annotation_min", "qa_min", "crosscheck_min", "meeting_min", "study_min",
    "training_min", "support_min", "documentation_min", "demo_min", "break_min",
    "downtime_min", "free_min",
]

# Activity names: the minute column without its "_min" suffix.
ACTIVITIES = [c[: -len("_min")] for c in MINUTE_COLUMNS]

# Hour columns of the merged report, one per activity.
ACTIVITY_HOUR_COLUMNS = [f"{a}_hours" for a in ACTIVITIES]

PROJECT_ROWS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PROJECT_COLUMNS + ["remarks"]]
)

TIME_LOG_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("project_batch", T.StringType()),
        T.StructField("work_date", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in MINUTE_COLUMNS]
    + [T.StructField("notes", T.StringType())]
)

CUSTOM_FIELD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

TASKS_SCHEMA = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("date_created", T.TimestampType()),
        T.StructField("date_updated", T.TimestampType()),
        T.StructField("list_id", T.StringType()),
        T.StructField("custom_fields", T.ArrayType(CUSTOM_FIELD)),
    ]
)

DROPDOWN_OPTION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("orderindex", T.IntegerType()),
    ]
)

FIELD_DEFS_SCHEMA = T.StructType(
    [
        T.StructField("field_id", T.StringType()),
        T.StructField("list_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "type_config",
            T.StructType(
                [
                    T.StructField("options", T.ArrayType(DROPDOWN_OPTION)),
                    T.StructField("sorting", T.StringType()),
                ]
            ),
        ),
        T.StructField("date_created", T.TimestampType()),
        T.StructField("required", T.BooleanType()),
    ]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# Task list and dropdown field the reports decode industries from.
DEFAULT_LIST_ID = "901100223344"
DEFAULT_INDUSTRY_FIELD_ID = "3f6c2a9e-0b41-4d7a-9e55-1c0d8a7b2e10"

NOT_SET = "Not Set"

# Sheet header labels of the project report, keyed by canonical column.
PROJECT_REPORT_LABELS = {
    "project_batch": "Project Batch",
    "month": "Month",
    "client_source": "Client Source",
    "start_date": "START DATE",
    "completion_date": "COMPLETION DATE",
    "tool_type": "Tool TYPE (POLYGON, POLYLINE ETC)",
    "industry_type": "Industry Type",
    "project": "Project",
    "dl": "DL",
    "effective_hours": "SUM of Effective Work Hour",
    "bonus": "SUM of Bonus",
    "penalty": "SUM of Penalty",
    "final_hours": "SUM of Final Working Hour",
    "accuracy": "AVERAGE of Accuracy",
    "billing_hours": "SUM of Client Billing Hours",
    "remote_hours": "Remote Hours",
    "inhouse_hours": "Inhouse Hours",
    "logged_hours": "Internal Logged Hours",
    "other_hours": "Other Hours (Excl. Anno+QA)",
    "core_hours": "Internal Logged Hours (Anno+QA)",
}

# Work types whose pivot columns carry a friendlier label.
TYPE_COLUMN_LABELS = {
    "ANNOTATION": "Annotation Hours",
    "QC": "QC Hours",
    "TRACKING": "Tracking Hours",
}

# Time-log form questions for the twelve minute columns, in form order.
MINUTE_LABELS = {
    "annotation_min": "Annotation Time (Minutes)",
    "qa_min": "QA Time (Minutes)",
    "crosscheck_min": "Crosscheck Time (Minutes)",
    "meeting_min": "Meeting Time (Minutes)",
    "study_min": "Project Study (Minutes)",
    "training_min": "Resource Training (Minutes) - This section is for lead",
    "support_min": "Q&A Group support (Minutes)",
    "documentation_min": "Documentation (Minutes)",
    "demo_min": "Demo (Minutes)",
    "break_min": "Break Time (Minutes)",
    "downtime_min": "Server Downtime (Minutes)",
    "free_min": "Free time (Minutes)",
}

# Form questions that name the two keys of a time-log response.
FORM_KEY_LABELS = {
    "project_batch": "Project you worked on (Use Ctrl+F to search your required information)",
    "worker_id": "QAI ID (Use Ctrl+F to search your required information)",
}

# Sheet header labels of the merged report, keyed by canonical column.
MERGED_REPORT_LABELS = {
    "report_month": "REPORT_MONTH",
    "start_date": "START DATE",
    "completion_date": "COMPLETION DATE",
    "project_batch": "Project Batch",
    "worker_id": "QAI ID",
    "full_name": "Full Name",
    "client_source": "Client Source",
    "industry_type": "Industry Type",
    "tool_type": "Tool TYPE (POLYGON, POLYLINE ETC)",
    "project": "Project",
    "resource_type": "Resource Type",
    "resource_allocation": "Resource Allocation",
    "dl": "DL",
    "pdl": "PDL",
    "effective_hours": "Effective Work Hour",
    "final_hours": "Final Working Hour",
    "bonus": "Bonus",
    "penalty": "Penalty",
    "accuracy": "Accuracy",
    "billing_hours": "Client Billing Hours",
    **{f"{c[:-4]}_hours": MINUTE_LABELS[c] for c in MINUTE_COLUMNS},
    "total_logged_hours": "Total Logged Hours",
}

# Header labels of the assignment sheet, keyed by canonical column.
PROJECT_ROW_LABELS = {
    "month": "Month",
    "work_type": "Type",
    **{c: label for c, label in MERGED_REPORT_LABELS.items() if c in PROJECT_COLUMNS},
}

# Header labels of the time-log form's responses, keyed by canonical column.
TIME_LOG_LABELS = {**FORM_KEY_LABELS, **MINUTE_LABELS}
