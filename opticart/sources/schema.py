"""Declared model of the eyewear retail store: table schemas, keys, references and delete rules.

Every table is read with an explicit ``StructType`` (never inferred).  Declared text lengths are kept
beside the schema so that audits and loads can enforce them; Parquet itself has no length limit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    # Detail tables carry a load time; the newest copy of a key wins there.
    version_column: str | None = None
    references: tuple["Reference", ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        """Read schema of the raw extract: every field nullable, since audits must see null keys too."""
        return T.StructType([T.StructField(c.name, c.dtype, nullable=True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


@dataclass(frozen=True)
class Reference:
    """A declared foreign key ``child.columns -> parent.columns``."""

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str = "block"  # "cascade", "set_null" or "block"

    @property
    def label(self) -> str:
        return f"{self.child}.{','.join(self.columns)}->{self.parent}.{','.join(self.parent_columns)}"


def _c(name: str, dtype: T.DataType, max_len: int | None = None) -> Column:
    return Column(name, dtype, max_len)


S, L, D, I = T.StringType(), T.LongType(), T.DateType(), T.IntegerType()
TS = T.TimestampNTZType()

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec(
            "person",
            (
                _c("person_id", L), _c("f_name", S, 100), _c("l_name", S, 100), _c("dob", D),
                _c("gender", S, 10), _c("street", S, 255), _c("city", S, 100), _c("state", S, 100),
                _c("zip", S, 20),
            ),
            ("person_id",),
        ),
        TableSpec(
            "person_contact",
            (_c("person_id", L), _c("phone", S, 20), _c("email", S, 255)),
            ("person_id", "phone"),
        ),
        TableSpec("shop_customer", (_c("cust_person_id", L), _c("cust_id", S, 50)), ("cust_person_id",)),
        TableSpec(
            "employee",
            (
                _c("emp_person_id", L), _c("emp_id", S, 50), _c("position", S, 100), _c("salary", MONEY),
                _c("hire_date", D), _c("sales_target", MONEY), _c("supervisor_emp_person_id", L),
            ),
            ("emp_person_id",),
        ),
        TableSpec(
            "optometrist",
            (_c("opti_emp_person_id", L), _c("opt_emp_id", S, 50), _c("opt_id", S, 50), _c("lisence_no", S, 100)),
            ("opti_emp_person_id",),
        ),
        TableSpec(
            "shop_supplier",
            (_c("supplier_id", L), _c("name", S, 255), _c("email", S, 255), _c("phone", S, 20)),
            ("supplier_id",),
        ),
        TableSpec(
            "product",
            (
                _c("product_id", L), _c("model", S, 100), _c("brand", S, 100), _c("size_mm", S, 50),
                _c("price", MONEY), _c("category", S, 100), _c("color", S, 50), _c("material", S, 100),
                _c("lenstype", S, 100),
            ),
            ("product_id",),
        ),
        TableSpec(
            "warranty",
            (
                _c("warr_no", S, 100), _c("period", S, 100), _c("status", S, 50),
                _c("coverage_details", S), _c("refund_amt", MONEY),
            ),
            ("warr_no",),
        ),
        TableSpec(
            "prescription",
            (
                _c("prescription_id", L), _c("opti_emp_person_id", L), _c("cust_person_id", L),
                _c("issue_date", D), _c("lens_type", S, 100), _c("left_details", S, 100),
                _c("right_details", S, 100), _c("opt_emp_id", S, 50), _c("opt_id", S, 50),
            ),
            ("prescription_id",),
        ),
        TableSpec(
            "buys_details",
            (
                _c("cust_person_id", L), _c("product_id", L), _c("buy_date", D), _c("warr_no", S, 100),
                _c("payment_method", S, 50), _c("total_sale_value", MONEY), _c("quantity", I),
                _c("recorded_at", TS),
            ),
            ("cust_person_id", "product_id", "buy_date"),
            version_column="recorded_at",
        ),
        TableSpec(
            "sells_details",
            (_c("emp_person_id", L), _c("product_id", L), _c("date_sold", D), _c("quantity", I), _c("recorded_at", TS)),
            ("emp_person_id", "product_id", "date_sold"),
            version_column="recorded_at",
        ),
        TableSpec(
            "supplies_details",
            (
                _c("supplier_id", L), _c("product_id", L), _c("supply_date", D), _c("quantity", I),
                _c("unit_cost", MONEY), _c("recorded_at", TS),
            ),
            ("supplier_id", "product_id", "supply_date"),
            version_column="recorded_at",
        ),
    ]
}

# The twelve tables shipped as raw files, parents before children.
TABLE_NAMES: tuple[str, ...] = (
    "person", "person_contact", "shop_customer", "employee", "optometrist", "shop_supplier",
    "product", "warranty", "prescription", "buys_details", "sells_details", "supplies_details",
)

# Declared references among the shipped tables, with their delete rules.
REFERENCES: tuple[Reference, ...] = (
    Reference("person_contact", ("person_id",), "person", ("person_id",), "cascade"),
    Reference("shop_customer", ("cust_person_id",), "person", ("person_id",), "cascade"),
    Reference("employee", ("emp_person_id",), "person", ("person_id",), "cascade"),
    Reference("employee", ("supervisor_emp_person_id",), "employee", ("emp_person_id",), "set_null"),
    Reference("optometrist", ("opti_emp_person_id",), "employee", ("emp_person_id",), "cascade"),
    Reference("sells_details", ("emp_person_id",), "employee", ("emp_person_id",), "block"),
    Reference("buys_details", ("cust_person_id",), "shop_customer", ("cust_person_id",), "block"),
    Reference("prescription", ("cust_person_id",), "shop_customer", ("cust_person_id",), "cascade"),
    Reference("prescription", ("opti_emp_person_id",), "optometrist", ("opti_emp_person_id",), "set_null"),
    Reference("buys_details", ("product_id",), "product", ("product_id",), "block"),
    Reference("sells_details", ("product_id",), "product", ("product_id",), "block"),
    Reference("supplies_details", ("product_id",), "product", ("product_id",), "block"),
    Reference("supplies_details", ("supplier_id",), "shop_supplier", ("supplier_id",), "block"),
    Reference("buys_details", ("warr_no",), "warranty", ("warr_no",), "set_null"),
)

# Business date of each detail table.
BUSINESS_DATE: dict[str, str] = {
    "buys_details": "buy_date",
    "sells_details": "date_sold",
    "supplies_details": "supply_date",
}

# Junction tables of the model: distinct key pairs of the detail tables.
JUNCTIONS: dict[str, tuple[str, str, str]] = {
    "sells": ("sells_details", "emp_person_id", "product_id"),
    "buys": ("buys_details", "cust_person_id", "product_id"),
    "supplies": ("supplies_details", "supplier_id", "product_id"),
}

# The model's fifteen tables: the twelve above and the junction tables, parents before children.
MODEL: dict[str, TableSpec] = TABLES | {
    name: TableSpec(name, (_c(party, L), _c(product, L)), (party, product)) for name, (_, party, product) in JUNCTIONS.items()
}
MODEL_NAMES: tuple[str, ...] = (
    *(n for n in TABLE_NAMES if not n.endswith("_details")), *JUNCTIONS, *(detail for detail, _, _ in JUNCTIONS.values()),
)

# Declared references of the model: details name a pair of their junction table and go with it.
MODEL_REFERENCES: tuple[Reference, ...] = (
    *(r for r in REFERENCES if r.child not in BUSINESS_DATE or r.parent == "warranty"),
    Reference("sells", ("emp_person_id",), "employee", ("emp_person_id",), "block"),
    Reference("buys", ("cust_person_id",), "shop_customer", ("cust_person_id",), "block"),
    Reference("supplies", ("supplier_id",), "shop_supplier", ("supplier_id",), "block"),
    *(Reference(name, ("product_id",), "product", ("product_id",), "block") for name in JUNCTIONS),
    *(Reference(detail, (party, product), name, (party, product), "cascade") for name, (detail, party, product) in JUNCTIONS.items()),
)

# Sanity bounds for stored values.
QUANTITY_RANGE = (-99999, 99999)
LATEST_PLAUSIBLE_DATE = "2026-12-31"
EARLIEST_PLAUSIBLE_DOB = "1901-01-01"


def spec(name: str) -> TableSpec:
    return TABLES[name]


def declared_references(names) -> tuple[Reference, ...]:
    """The references that hold among the tables ``names``: through the junction tables where they are present."""
    return MODEL_REFERENCES if set(JUNCTIONS) <= set(names) else REFERENCES
