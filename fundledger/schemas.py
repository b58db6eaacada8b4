"""Declared schemas of the six ledger tables.

Every table is read with its schema, never inferred, so a file whose column
types drift fails the read instead of silently changing arithmetic.  Money is
``DECIMAL(18,2)`` and times are zone-less.
"""

from pyspark.sql import types as T

GL_MASTER = T.StructType(
    [
        T.StructField("a_org", T.StringType()),
        T.StructField("a_object", T.StringType()),
        T.StructField("a_project", T.StringType()),
        T.StructField("a_account_type", T.StringType()),
        T.StructField("a_charcode", T.StringType()),
        T.StructField("a_fund_seg1", T.StringType()),
        T.StructField("gp_curr_year", T.IntegerType()),
        T.StructField("gp_deflt_year", T.IntegerType()),
        T.StructField("d_cy_revised_bud", T.DecimalType(18, 2)),
        T.StructField("d_ly1_rev_bud", T.DecimalType(18, 2)),
        T.StructField("d_ny_rev_bud", T.DecimalType(18, 2)),
        T.StructField("d_bud_ny_level5", T.DecimalType(18, 2)),
    ]
)

GL_DETAIL = T.StructType(
    [
        T.StructField("j_jnl_number", T.LongType()),
        T.StructField("j_jnl_line", T.IntegerType()),
        T.StructField("a_org", T.StringType()),
        T.StructField("a_object", T.StringType()),
        T.StructField("j_transact_year", T.IntegerType()),
        T.StructField("j_transact_period", T.IntegerType()),
        T.StructField("j_jnl_source", T.StringType()),
        T.StructField("j_debit_amount", T.DecimalType(18, 2)),
        T.StructField("j_credit_amount", T.DecimalType(18, 2)),
        T.StructField("j_post_dt", T.TimestampNTZType()),
        T.StructField("j_desc", T.StringType()),
    ]
)

PA_TRANSACT_DETAIL = T.StructType(
    [
        T.StructField("a_project", T.StringType()),
        T.StructField("jl_source_code", T.StringType()),
        T.StructField("jl_transaction_amt", T.DecimalType(18, 2)),
        T.StructField("jl_comment", T.StringType()),
        T.StructField("jl_effective_dt", T.TimestampNTZType()),
        T.StructField("jl_gl_obj", T.StringType()),
        T.StructField("jl_jnl_ref1", T.StringType()),
    ]
)

GL_OBJECT = T.StructType(
    [T.StructField("a_object", T.StringType()), T.StructField("a_object_desc", T.StringType())]
)

AP_VENDOR = T.StructType(
    [
        T.StructField("a_vendor_number", T.StringType()),
        T.StructField("a_vendor_name", T.StringType()),
    ]
)

PA_PROJECT_MASTER = T.StructType(
    [
        T.StructField("a_project", T.StringType()),
        T.StructField("ma_project_title", T.StringType()),
    ]
)

TABLES = {
    "gl_master": GL_MASTER,
    "gl_detail": GL_DETAIL,
    "pa_transact_detail": PA_TRANSACT_DETAIL,
    "gl_object": GL_OBJECT,
    "ap_vendor": AP_VENDOR,
    "pa_project_master": PA_PROJECT_MASTER,
}

# Code columns of each table; they lose trailing spaces when read for reports.
CODE_COLUMNS = {
    "gl_master": ["a_org", "a_object", "a_project", "a_account_type", "a_charcode", "a_fund_seg1"],
    "gl_detail": ["a_org", "a_object", "j_jnl_source"],
    "pa_transact_detail": ["a_project", "jl_source_code", "jl_gl_obj", "jl_jnl_ref1"],
    "gl_object": ["a_object"],
    "ap_vendor": ["a_vendor_number"],
    "pa_project_master": ["a_project"],
}

MONEY = T.DecimalType(18, 2)
CATEGORY_CODE = T.DecimalType(5, 2)
