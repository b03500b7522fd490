"""Table schemas, and the unique and foreign key constraints enforced on load."""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(24,4)"
MONEY_TOTAL = "decimal(34,4)"

_TYPE_NAMES = {"": "string", "money": MONEY, "ts": "timestamp_ntz"}


@dataclass(frozen=True)
class TableLayout:
    """Schema and constraints of a venture table and its source CSV file.

    Attributes:
        fields: the CSV fields in file order, as ``name [type]``; the type defaults to string.
        key: the unique key column, if any.
        version: if set, deduplication keeps the latest record per key by this column instead of the first.
        object_references: foreign key columns referencing objects. Leading and trailing spaces are trimmed.
        round_reference: the foreign key column referencing funding rounds, if any.
        checked: whether to reject records with an unmatched foreign key.
        stored_as_text: typed fields that are stored as strings.
    """

    name: str
    fields: str
    key: str | None = None
    version: str | None = None
    object_references: tuple[str, ...] = ()
    round_reference: str | None = None
    checked: bool = True
    stored_as_text: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def dataset_name(self) -> str:
        """The table's name in a data folder, which is shared with tables from other domains."""
        return "venture_objects" if self.name == "objects" else self.name

    @property
    def checked_references(self) -> dict[str, TableLayout]:
        """A mapping from each foreign key column validated on load to the table it references."""
        round_refs = (
            {self.round_reference: FUNDING_ROUNDS} if self.round_reference else {}
        )
        return (
            dict.fromkeys(self.object_references, OBJECTS) | round_refs
            if self.checked
            else {}
        )

    @property
    def parents(self) -> list[TableLayout]:
        """The tables that must be loaded before this one, in load order."""
        return list(dict.fromkeys(self.checked_references.values()))

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each field, in file order."""
        parts = (field.strip().partition(" ") for field in self.fields.split(","))
        return {name: _TYPE_NAMES.get(dtype, dtype) for name, _, dtype in parts}

    @property
    def stored_types(self) -> dict[str, str]:
        return {
            name: "string" if name in self.stored_as_text else dtype
            for name, dtype in self.types.items()
        }

    @property
    def stored_schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.stored_types.items())


OBJECTS = TableLayout(
    "objects",
    """id, entity_type, entity_id, parent_id, name, normalized_name, permalink, category_code, status,
    founded_at date, closed_at date, domain, homepage_url, twitter_username, logo_url, logo_width int,
    logo_height int, short_description, description, overview, tag_list, country_code, state_code, city, region,
    first_investment_at date, last_investment_at date, investment_rounds int, invested_companies int,
    first_funding_at date, last_funding_at date, funding_rounds int, funding_total_usd money,
    first_milestone_at date, last_milestone_at date, milestones int, relationships int, created_by,
    created_at ts, updated_at ts""",
    key="entity_id",
    version="updated_at",
)
PEOPLE = TableLayout(
    "people",
    "id bigint, object_id, first_name, last_name, birthplace, affiliation_name",
    key="object_id",
    object_references=("object_id",),
)
OFFICES = TableLayout(
    "offices",
    """id bigint, object_id, office_id, description, region, address1, address2, city, zip_code, state_code,
    country_code, latitude double, longitude double, created_at ts, updated_at ts""",
    object_references=("object_id",),
)
DEGREES = TableLayout(
    "degrees",
    "id bigint, object_id, degree_type, subject, institution, graduated_at date, created_at ts, updated_at ts",
    object_references=("object_id",),
)
MILESTONES = TableLayout(
    "milestones",
    """id bigint, object_id, milestone_at date, milestone_code, description, source_url, source_description,
    created_at ts, updated_at ts""",
    object_references=("object_id",),
)
FUNDS = TableLayout(
    "funds",
    """id bigint, fund_id, object_id, name, funded_at date, raised_amount money, raised_currency_code,
    created_at ts, updated_at ts, source_url, source_description""",
    key="fund_id",
    object_references=("object_id",),
)
FUNDING_ROUNDS = TableLayout(
    "funding_rounds",
    """id bigint, funding_round_id, object_id, funded_at date, funding_round_type, funding_round_code,
    raised_amount money, raised_amount_usd money, raised_currency_code, pre_money_valuation money,
    pre_money_valuation_usd money, pre_money_currency_code, post_money_valuation money,
    post_money_valuation_usd money, post_money_currency_code, participants int, is_first_round boolean,
    is_last_round boolean, source_url, source_description, created_by, created_at ts, updated_at ts""",
    key="funding_round_id",
    object_references=("object_id",),
)
INVESTMENTS = TableLayout(
    "investments",
    "id bigint, funding_round_id, funded_object_id, investor_object_id, created_at ts, updated_at ts",
    object_references=("funded_object_id", "investor_object_id"),
    round_reference="funding_round_id",
)
ACQUISITIONS = TableLayout(
    "acquisitions",
    """id bigint, acquisition_id, acquiring_object_id, acquired_object_id, term_code, price_amount money,
    price_currency_code, acquired_at date, source_url, source_description, created_at ts, updated_at ts""",
    key="acquisition_id",
    object_references=("acquiring_object_id", "acquired_object_id"),
)
IPOS = TableLayout(
    "ipos",
    """id bigint, ipo_id, object_id, valuation_amount money, valuation_currency_code, raised_amount money,
    raised_currency_code, public_at date, stock_symbol, source_url, source_description, created_at ts,
    updated_at ts""",
    key="ipo_id",
    object_references=("object_id",),
    stored_as_text=("public_at",),
)
RELATIONSHIPS = TableLayout(
    "relationships",
    """id bigint, relationship_id, person_object_id, relationship_object_id, start_at date, end_at date,
    is_past boolean, sequence int, title, created_at ts, updated_at ts""",
    key="relationship_id",
    object_references=("person_object_id", "relationship_object_id"),
    checked=False,
)

# Load order. A table only references tables in earlier tiers.
LOAD_TIERS = (
    (OBJECTS,),
    (PEOPLE, OFFICES, DEGREES, MILESTONES, FUNDS, FUNDING_ROUNDS),
    (INVESTMENTS, ACQUISITIONS, IPOS, RELATIONSHIPS),
)
LAYOUTS = tuple(layout for tier in LOAD_TIERS for layout in tier)
FILE_NAMES = tuple(layout.file_name for layout in LAYOUTS)
# Tables used by the reports.
REPORTED_LAYOUTS = (OBJECTS, FUNDING_ROUNDS, INVESTMENTS, ACQUISITIONS, IPOS)

INVESTOR_ALIAS_SCHEMA = "investor_id string, investor_name string"
CSV_RECORDS_SCHEMA = "record_no bigint, file_name string, csv_text string"
METRIC_SAMPLES_SCHEMA = (
    "metric string, job string, instance string, labels map<string,string>, "
    "ts timestamp, value double, received_at timestamp"
)
MESH_VERTICES_SCHEMA = (
    "mesh_id bigint, vertex_id bigint, x double, y double, z double, "
    "nx double, ny double, nz double, r double, g double, b double"
)
MESH_TRIANGLES_SCHEMA = (
    "mesh_id bigint, triangle_id bigint, v0 bigint, v1 bigint, v2 bigint"
)
CLOUD_POINTS_SCHEMA = "point_id bigint, cloud_id bigint, x double, y double, z double, r double, g double, b double"
PLY_FILES_SCHEMA = "file_id bigint, file_name string, ply_text string"
