"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

EMPLOYEES = T.StructType([
    T.StructField("emp_id", T.StringType()),
    T.StructField("emp_name", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("comm", T.IntegerType()),
    T.StructField("dept_id", T.IntegerType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("dept_id", T.IntegerType()),
    T.StructField("dept_name", T.StringType()),
    T.StructField("location", T.StringType()),
])

PROJECTS = T.StructType([
    T.StructField("proj_code", T.StringType()),
    T.StructField("proj_name", T.StringType()),
    T.StructField("created_when", T.StringType()),
    T.StructField("last_edited_when", T.StringType()),
    T.StructField("last_edited_by", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("stock_item_id", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("package_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("tax_rate", T.DoubleType()),
    T.StructField("picked_quantity", T.IntegerType()),
    T.StructField("picking_completed_when", T.TimestampNTZType()),
    T.StructField("last_edited_by", T.IntegerType()),
    T.StructField("last_edited_when", T.TimestampNTZType()),
])

CUSTOMER_ACCOUNTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("bill_to_customer_id", T.LongType()),
    T.StructField("customer_category", T.StringType()),
    T.StructField("buying_group", T.StringType()),
    T.StructField("primary_contact", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("delivery_city", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("credit_limit", T.DecimalType(18, 2)),
    T.StructField("account_opened", T.DateType()),
    T.StructField("is_on_credit_hold", T.BooleanType()),
    T.StructField("valid_from", T.TimestampNTZType()),
])

STUDENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

STUDENT_CHANGES = T.StructType([
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

# The stored mart: text everywhere except the two counts, as the table was
# declared for the reporting tool that reads it.
EMP_DETAIL = T.StructType([
    T.StructField("emp_id", T.StringType()),
    T.StructField("emp_name", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("hire_date", T.StringType()),
    T.StructField("days_employed", T.StringType()),
    T.StructField("dept_id", T.StringType()),
    T.StructField("dept_name", T.StringType()),
    T.StructField("dept_location", T.StringType()),
    T.StructField("project_count", T.IntegerType()),
    T.StructField("bonus", T.IntegerType()),
    T.StructField("last_bonus_date", T.StringType()),
    T.StructField("refreshed_on", T.StringType()),
])
