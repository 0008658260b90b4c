"""Specs of the six bronze tables and of the extract files that feed them.

Bronze keeps what the source systems deliver: ids and dates typed where the source
declares them, every other value as text (amounts and compact sales dates included),
so that cleansing rules run in the silver layer and nothing is lost at load time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """One bronze table and the extract file it is loaded from."""

    table: str
    extract: str
    schema: T.StructType
    id_fields: tuple[str, ...] = ()
    date_fields: tuple[str, ...] = ()
    max_length: int = 50
    long_fields: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def limit(self, column: str) -> int:
        return self.long_fields.get(column, self.max_length)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


S, L, D = T.StringType(), T.LongType(), T.DateType()

CUST_INFO = TableSpec(
    table="crm_cust_info", extract="cust_info",
    schema=_schema(("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
                   ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D)),
    id_fields=("cst_id",), date_fields=("cst_create_date",))

PRD_INFO = TableSpec(
    table="crm_prd_info", extract="prd_info",
    schema=_schema(("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", S),
                   ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D)),
    id_fields=("prd_id",), date_fields=("prd_start_dt", "prd_end_dt"))

SALES_DETAILS = TableSpec(
    table="crm_sales_details", extract="sales_details",
    schema=_schema(("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
                   ("sls_order_dt", S), ("sls_ship_dt", S), ("sls_due_dt", S),
                   ("sls_sales", S), ("sls_quantity", S), ("sls_price", S)),
    id_fields=("sls_cust_id",))

CUST_AZ12 = TableSpec(
    table="erp_cust_az12", extract="CUST_AZ12",
    schema=_schema(("cid", S), ("bdate", D), ("gen", S)),
    date_fields=("bdate",), long_fields={"cid": 100})

LOC_A101 = TableSpec(
    table="erp_loc_a101", extract="LOC_A101",
    schema=_schema(("cid", S), ("cntry", S)))

PX_CAT_G1V2 = TableSpec(
    table="erp_px_cat_g1v2", extract="PX_CAT_G1V2",
    schema=_schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)))

# Load order of the bronze layer: CRM extracts first, then ERP.
BRONZE_SPECS: tuple[TableSpec, ...] = (
    CUST_INFO, PRD_INFO, SALES_DETAILS, CUST_AZ12, LOC_A101, PX_CAT_G1V2)

BY_EXTRACT = {spec.extract: spec for spec in BRONZE_SPECS}
BY_TABLE = {spec.table: spec for spec in BRONZE_SPECS}

LANDING_SCHEMA = _schema(("line_id", L), ("batch_id", T.IntegerType()),
                         ("received_at", T.TimestampNTZType()), ("file_path", S),
                         ("line_no", T.IntegerType()), ("line", S))
