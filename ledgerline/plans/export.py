"""The property export: classify clients, resolve lookups, enrich, filter, recode and order.

Every job here is one lazy plan over the CRM's source tables (``crm_client``,
``crm_client_detail``, ``type_code``, ``crm_address``, ``crm_person``). All joins
are without hints, so Spark picks their method by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.rules import (
    COUNTRY_ALIASES,
    EXCLUDED_CLIENT_IDS,
    PROPERTY_OVERRIDE_IDS,
    PROPERTY_TYPE_RECODES,
    canonical_country as canonical_country_col,
    recode,
)
from ledgerline.functions.text import concat_text, first_non_blank, match_key
from ledgerline.operators.conform import (
    CLIENT_LOOKUPS,
    client_class,
    enrich,
    live_client_condition,
    project_as,
    lookup_labels,
    not_individual,
)
from ledgerline.operators.positions import with_positions
from ledgerline.session import new_output_path
from ledgerline.plans.export_store import changed_parts, read_parts, store_export
from ledgerline.plans.common import (
    COMPANY_KEYS_SQL,
    EXCLUDED_SQL,
    OVERRIDES_SQL,
    PROPERTY_KEYS_SQL,
    country_sql,
    mkey,
    recode_sql,
    table,
)

ADDRESS_COLUMNS = ("address1", "address2", "city", "state", "zip", "country")

# ---------------------------------------------------------------- building blocks


def with_type_name(clients: DataFrame, type_code: DataFrame, name: str = "type_property_name") -> DataFrame:
    """Add the raw property type label of each client (null when null or unmatched)."""
    return lookup_labels(clients, type_code, [("type_property_id", "property", name)])


def classified(clients: DataFrame, type_code: DataFrame, overrides=PROPERTY_OVERRIDE_IDS) -> DataFrame:
    """Non-individual clients with their ``class`` column (Property, Company or Unknown)."""
    typed = clients if "type_property_name" in clients.columns else with_type_name(clients, type_code)
    t = F.col("type_property_name")
    return typed.where(not_individual(t)).withColumn(
        "class", client_class(F.col("client_id"), F.col("number_of_rooms"), t, F.col("is_parent_company"), overrides)
    )


def live(clients: DataFrame, type_code: DataFrame, excluded=EXCLUDED_CLIENT_IDS) -> DataFrame:
    """Clients that pass the export's filters."""
    typed = clients if "type_property_name" in clients.columns else with_type_name(clients, type_code)
    return typed.where(live_client_condition(F.col("client_id"), F.col("type_property_name"), excluded))


def live_properties(clients: DataFrame, type_code: DataFrame, excluded=EXCLUDED_CLIENT_IDS,
                    overrides=PROPERTY_OVERRIDE_IDS) -> DataFrame:
    """Live clients classed Property (classification and filters share one lookup join)."""
    typed = clients if "type_property_name" in clients.columns else with_type_name(clients, type_code)
    return classified(live(typed, type_code, excluded), type_code, overrides).where(F.col("class") == "Property")


def contract_holder(legal_name="legal_name", client_name="client_name"):
    """Legal name when it is not blank, else the client name as stored (which may itself be blank)."""
    return F.coalesce(first_non_blank(legal_name), F.col(client_name))


def toll_free_number(tent="tent_toll_free_number", call_center="call_center_phone_number"):
    return first_non_blank(tent, call_center)


def with_account_manager(clients: DataFrame, persons: DataFrame, name: str = "account_manager") -> DataFrame:
    """Add 'first last' of the client's account manager, each missing part taken as ''."""
    staff = persons.groupBy("person_id").agg(F.first("first_name").alias("__f"), F.first("last_name").alias("__l"))
    out = enrich(clients, staff, "account_manager_id", "person_id", [("__f", "__mf"), ("__l", "__ml")])
    return out.withColumn(name, concat_text("__mf", "__ml")).drop("__mf", "__ml")


def with_address(clients: DataFrame, addresses: DataFrame, cols=ADDRESS_COLUMNS, prefix: str = "") -> DataFrame:
    return enrich(clients, addresses, "address_id", "address_id", [(c, prefix + c) for c in cols])


# ---------------------------------------------------------------- named jobs


def classify_clients(spark: SparkSession, root: str) -> DataFrame:
    """Class of every non-individual client by the export's first-true rule."""
    clients = table(spark, root, "crm_client").select("client_id", "number_of_rooms", "type_property_id", "is_parent_company")
    return classified(clients, table(spark, root, "type_code")).select("client_id", "class")


CLIENT_TYPED_SQL = """
pt AS (SELECT type_id, min(type_name) AS type_name FROM type_code WHERE lookup = 'property' AND type_id IS NOT NULL GROUP BY type_id),
c AS (SELECT c.*, pt.type_name AS t FROM crm_client c LEFT JOIN pt ON c.type_property_id = pt.type_id)
"""

CLASS_CASE_SQL = f"""CASE WHEN number_of_rooms > 1 THEN 'Property'
  WHEN client_id IN {OVERRIDES_SQL} THEN 'Property'
  WHEN {mkey('t')} IN {COMPANY_KEYS_SQL} THEN 'Company'
  WHEN {mkey('t')} IN {PROPERTY_KEYS_SQL} THEN 'Property'
  WHEN is_parent_company = 1 THEN 'Company'
  WHEN {mkey('t')} = 'individual' THEN 'Contact'
  ELSE 'Unknown' END"""

NOT_INDIVIDUAL_SQL = f"coalesce({mkey('t')} <> 'individual', true)"

LIVE_SQL = f"""(is_deleted = 0 OR is_deleted IS NULL) AND (is_prospect = 0 OR is_prospect IS NULL)
  AND {NOT_INDIVIDUAL_SQL} AND (is_admin_company <> 1 OR is_admin_company IS NULL)
  AND client_id NOT IN {EXCLUDED_SQL}"""

CLASSIFY_CLIENTS_SQL = f"""WITH {CLIENT_TYPED_SQL}
SELECT client_id, {CLASS_CASE_SQL} AS class FROM c WHERE {NOT_INDIVIDUAL_SQL}"""


def live_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients that pass the export's filters, with their four flags as stored."""
    clients = table(spark, root, "crm_client").select(
        "client_id", "type_property_id", "is_deleted", "is_prospect", "is_admin_company", "is_parent_company")
    return live(clients, table(spark, root, "type_code")).select(
        "client_id", "is_deleted", "is_prospect", "is_admin_company", "is_parent_company")


LIVE_CLIENTS_SQL = f"""WITH {CLIENT_TYPED_SQL}
SELECT client_id, is_deleted, is_prospect, is_admin_company, is_parent_company FROM c WHERE {LIVE_SQL}"""


def class_by_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live clients counted by class and status label (status as its match key, null its own group)."""
    clients = table(spark, root, "crm_client").select(
        "client_id", "number_of_rooms", "type_property_id", "is_parent_company", "is_deleted", "is_prospect",
        "is_admin_company", "client_status_id")
    type_code = table(spark, root, "type_code")
    rows = lookup_labels(clients, type_code, [("type_property_id", "property", "type_property_name"),
                                              ("client_status_id", "client_status", "__status")])
    rows = classified(live(rows, type_code), type_code)
    return rows.groupBy("class", match_key("__status").alias("status")).agg(F.count(F.lit(1)).alias("n_clients"))


CLASS_BY_STATUS_COUNTS_SQL = f"""WITH {CLIENT_TYPED_SQL},
st AS (SELECT type_id, min(type_name) AS type_name FROM type_code WHERE lookup = 'client_status' GROUP BY type_id)
SELECT {CLASS_CASE_SQL} AS class, {mkey('st.type_name')} AS status, count(*)::BIGINT AS n_clients
FROM c LEFT JOIN st ON c.client_status_id = st.type_id
WHERE {LIVE_SQL}
GROUP BY ALL"""


def resolve_lookup_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every client's eleven lookup codes resolved to labels, as stored; null when null or unmatched."""
    codes = [c for c, _, _ in CLIENT_LOOKUPS]
    clients = table(spark, root, "crm_client").select("client_id", *codes)
    out = lookup_labels(clients, table(spark, root, "type_code"))
    return out.select("client_id", *[label for _, _, label in CLIENT_LOOKUPS])


def _lookup_sql_parts():
    ctes, cols, joins = [], [], []
    for i, (code, lookup, label) in enumerate(CLIENT_LOOKUPS):
        ctes.append(f"l{i} AS (SELECT type_id, min(type_name) AS type_name FROM type_code WHERE lookup = '{lookup}' GROUP BY type_id)")
        cols.append(f"l{i}.type_name AS {label}")
        joins.append(f"LEFT JOIN l{i} ON c.{code} = l{i}.type_id")
    return ctes, cols, joins


_LK_CTES, _LK_COLS, _LK_JOINS = _lookup_sql_parts()
RESOLVE_LOOKUP_LABELS_SQL = (
    "WITH " + ",\n".join(_LK_CTES) + "\nSELECT c.client_id, " + ", ".join(_LK_COLS)
    + "\nFROM crm_client c " + " ".join(_LK_JOINS)
)


def recode_property_type(spark: SparkSession, root: str) -> DataFrame:
    """Each client's raw property type and the target type it is recoded to (no chaining)."""
    clients = table(spark, root, "crm_client").select("client_id", "type_property_id")
    out = with_type_name(clients, table(spark, root, "type_code"), "raw_type")
    return out.select("client_id", "raw_type", recode(F.col("raw_type"), PROPERTY_TYPE_RECODES).alias("property_type"))


RECODE_PROPERTY_TYPE_SQL = f"""WITH {CLIENT_TYPED_SQL}
SELECT client_id, t AS raw_type, {recode_sql('t')} AS property_type FROM c"""


def canonical_country(spark: SparkSession, root: str) -> DataFrame:
    """Each address's raw country and the target's country name for it."""
    addresses = table(spark, root, "crm_address").select("address_id", "country")
    return addresses.select("address_id", F.col("country").alias("raw_country"),
                            canonical_country_col(F.col("country"), COUNTRY_ALIASES).alias("country"))


CANONICAL_COUNTRY_SQL = f"""SELECT address_id, country AS raw_country, {country_sql('country')} AS country FROM crm_address"""


def country_canonical_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw country spelling, its canonical name, whether it changes, and how many addresses have it."""
    rows = canonical_country(spark, root)
    return rows.groupBy("raw_country").agg(
        F.first("country").alias("country"), F.count(F.lit(1)).alias("n_addresses")
    ).select("raw_country", "country", F.coalesce(F.col("country") != F.col("raw_country"), F.lit(False)).alias("changed"),
             "n_addresses")


COUNTRY_CANONICAL_AUDIT_SQL = f"""SELECT country AS raw_country, {country_sql('country')} AS country,
  coalesce({country_sql('country')} <> country, false) AS changed, count(*)::BIGINT AS n_addresses
FROM crm_address GROUP BY country"""


def contract_holder_toll_free(spark: SparkSession, root: str) -> DataFrame:
    """Contract holder (legal name, else client name) and toll-free number of every client."""
    c = table(spark, root, "crm_client")
    return c.select("client_id", contract_holder().alias("contract_holder"), toll_free_number().alias("toll_free_number"))


CONTRACT_HOLDER_TOLL_FREE_SQL = """SELECT client_id,
  CASE WHEN legal_name IS NOT NULL AND rtrim(legal_name, ' ') <> '' THEN legal_name ELSE client_name END AS contract_holder,
  CASE WHEN tent_toll_free_number IS NOT NULL AND rtrim(tent_toll_free_number, ' ') <> '' THEN tent_toll_free_number
       WHEN call_center_phone_number IS NOT NULL AND rtrim(call_center_phone_number, ' ') <> '' THEN call_center_phone_number
  END AS toll_free_number
FROM crm_client"""


BLANK_DEFAULT_LOOKUPS = (
    ("type_hotel_brand_id", "hotel_brand", "brand"),
    ("type_hotel_sub_brand_id", "hotel_sub_brand", "sub_brand"),
    ("type_btv_hibox_server_id", "btv_hibox_server", "hibox_server"),
    ("type_btv_pms_id", "btv_pms", "pms_type"),
)


def lookup_blank_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Export defaults: '' for missing brand, sub-brand, server and PMS labels; code falls back to import id."""
    c = table(spark, root, "crm_client").select("client_id", "custom_id", "import_id", *[x for x, _, _ in BLANK_DEFAULT_LOOKUPS])
    out = lookup_labels(c, table(spark, root, "type_code"), BLANK_DEFAULT_LOOKUPS)
    return out.select("client_id", *[F.coalesce(F.col(n), F.lit("")).alias(n) for _, _, n in BLANK_DEFAULT_LOOKUPS],
                      F.coalesce("custom_id", "import_id").alias("brand_property_code"))


def _blank_defaults_sql():
    ctes, cols, joins = [], [], []
    for i, (code, lookup, name) in enumerate(BLANK_DEFAULT_LOOKUPS):
        ctes.append(f"b{i} AS (SELECT type_id, min(type_name) AS type_name FROM type_code WHERE lookup = '{lookup}' GROUP BY type_id)")
        cols.append(f"coalesce(b{i}.type_name, '') AS {name}")
        joins.append(f"LEFT JOIN b{i} ON c.{code} = b{i}.type_id")
    return ("WITH " + ",\n".join(ctes) + "\nSELECT c.client_id, " + ", ".join(cols)
            + ", coalesce(c.custom_id, c.import_id) AS brand_property_code FROM crm_client c " + " ".join(joins))


LOOKUP_BLANK_DEFAULTS_SQL = _blank_defaults_sql()


def account_manager_name(spark: SparkSession, root: str) -> DataFrame:
    """Each client's account manager as 'first last', missing parts as ''."""
    c = table(spark, root, "crm_client").select("client_id", "account_manager_id")
    return with_account_manager(c, table(spark, root, "crm_person")).select("client_id", "account_manager")


ACCOUNT_MANAGER_NAME_SQL = """SELECT c.client_id, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS account_manager
FROM crm_client c LEFT JOIN crm_person p ON c.account_manager_id = p.person_id"""


def client_address_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each client with its address columns as stored (null when no address matches)."""
    c = table(spark, root, "crm_client").select("client_id", "address_id")
    return with_address(c, table(spark, root, "crm_address")).select("client_id", "address_id", *ADDRESS_COLUMNS)


CLIENT_ADDRESS_ENRICH_SQL = """SELECT c.client_id, c.address_id, a.address1, a.address2, a.city, a.state, a.zip, a.country
FROM crm_client c LEFT JOIN crm_address a ON c.address_id = a.address_id"""


# ---------------------------------------------------------------- the core export

CORE_COLUMNS = ("client_id", "property_name", "property_status", "property_type", "country", "contract_holder",
                "toll_free_number", "account_manager", "brand", "sub_brand", "brand_property_code", "total_rooms")


def property_core_frame(clients: DataFrame, type_code: DataFrame, addresses: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per live property with the core export columns."""
    rows = lookup_labels(clients, type_code, [
        ("type_property_id", "property", "type_property_name"),
        ("client_status_id", "client_status", "__status"),
        ("type_hotel_brand_id", "hotel_brand", "__brand"),
        ("type_hotel_sub_brand_id", "hotel_sub_brand", "__sub_brand"),
    ])
    rows = live_properties(rows, type_code)
    rows = with_address(rows, addresses.select("address_id", "country"), ["country"], prefix="__addr_")
    rows = with_account_manager(rows, persons)
    return rows.select(
        "client_id",
        F.col("client_name").alias("property_name"),
        F.col("__status").alias("property_status"),
        recode(F.col("type_property_name"), PROPERTY_TYPE_RECODES).alias("property_type"),
        canonical_country_col(F.col("__addr_country"), COUNTRY_ALIASES).alias("country"),
        contract_holder().alias("contract_holder"),
        toll_free_number().alias("toll_free_number"),
        "account_manager",
        F.coalesce("__brand", F.lit("")).alias("brand"),
        F.coalesce("__sub_brand", F.lit("")).alias("sub_brand"),
        F.coalesce("custom_id", "import_id").alias("brand_property_code"),
        F.col("number_of_rooms").alias("total_rooms"),
    )


CORE_SOURCE_COLUMNS = ("client_id", "client_name", "legal_name", "custom_id", "import_id", "number_of_rooms",
                       "type_property_id", "type_hotel_brand_id", "type_hotel_sub_brand_id", "client_status_id",
                       "address_id", "account_manager_id", "is_parent_company", "is_deleted", "is_prospect",
                       "is_admin_company", "tent_toll_free_number", "call_center_phone_number")


def property_core(spark: SparkSession, root: str) -> DataFrame:
    """Core of the property export as a lazy plan over the four source tables."""
    return property_core_frame(
        table(spark, root, "crm_client").select(*CORE_SOURCE_COLUMNS), table(spark, root, "type_code"),
        table(spark, root, "crm_address"), table(spark, root, "crm_person"))


def live_property_core(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Core of the property export, written as a table (new path) for the properties load and read back. Keys are validated first."""
    _validate_keys(spark, root)
    target = path or new_output_path(spark, "property_core")
    property_core(spark, root).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


LIVE_PROPERTY_CORE_SQL = f"""WITH {CLIENT_TYPED_SQL},
st AS (SELECT type_id, min(type_name) AS type_name FROM type_code WHERE lookup = 'client_status' GROUP BY type_id),
hb AS (SELECT type_id, min(type_name) AS type_name FROM type_code WHERE lookup = 'hotel_brand' GROUP BY type_id),
hs AS (SELECT type_id, min(type_name) AS type_name FROM type_code WHERE lookup = 'hotel_sub_brand' GROUP BY type_id)
SELECT c.client_id, c.client_name AS property_name, st.type_name AS property_status,
  {recode_sql('c.t')} AS property_type, {country_sql('a.country')} AS country,
  CASE WHEN c.legal_name IS NOT NULL AND rtrim(c.legal_name, ' ') <> '' THEN c.legal_name ELSE c.client_name END AS contract_holder,
  CASE WHEN c.tent_toll_free_number IS NOT NULL AND rtrim(c.tent_toll_free_number, ' ') <> '' THEN c.tent_toll_free_number
       WHEN c.call_center_phone_number IS NOT NULL AND rtrim(c.call_center_phone_number, ' ') <> '' THEN c.call_center_phone_number END AS toll_free_number,
  coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS account_manager,
  coalesce(hb.type_name, '') AS brand, coalesce(hs.type_name, '') AS sub_brand,
  coalesce(c.custom_id, c.import_id) AS brand_property_code, c.number_of_rooms AS total_rooms
FROM c LEFT JOIN st ON c.client_status_id = st.type_id LEFT JOIN hb ON c.type_hotel_brand_id = hb.type_id
  LEFT JOIN hs ON c.type_hotel_sub_brand_id = hs.type_id
  LEFT JOIN crm_address a ON c.address_id = a.address_id LEFT JOIN crm_person p ON c.account_manager_id = p.person_id
WHERE {LIVE_SQL} AND {CLASS_CASE_SQL} = 'Property'"""


def export_order(core: DataFrame, name: str = "export_pos") -> DataFrame:
    """Position rows by status (compared on its match key, nulls first), ties by client id."""
    return with_positions(core, [match_key("property_status").asc_nulls_first(), F.col("client_id").asc()], name)


def export_status_order(spark: SparkSession, root: str) -> DataFrame:
    """The property export's order: position, client and status, null statuses first."""
    core = property_core(spark, root).select("client_id", "property_status")
    return export_order(core).select("export_pos", "client_id", "property_status")


EXPORT_STATUS_ORDER_SQL = f"""WITH core AS ({LIVE_PROPERTY_CORE_SQL})
SELECT (row_number() OVER (ORDER BY {mkey('property_status')} ASC NULLS FIRST, client_id ASC) - 1)::BIGINT AS export_pos,
  client_id, property_status FROM core"""


# ---------------------------------------------------------------- the full export (82 labelled columns)

# Export labels in the target's import order, each with its source: a source column of
# crm_client or crm_client_detail (pass-through), or one of the computed values below. Two labels repeat
# ('TV Models', 'Notes'); the second copy is written as 'TV Models.1' and 'Notes.1'.
EXPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("CRM Client Id", "client_id"), ("Property Name", "client_name"), ("Company or Property?", "=class"),
    ("Property Status", "=client_status_name"), ("Property Type", "=property_type"),
    ("Phone Number", "phone"), ("Alternate Phone Number", "phone2"), ("Fax", "fax"),
    ("Street", "=address1"), ("Street2", "=address2"), ("City", "=city"), ("State", "=state"), ("Zip", "=zip"),
    ("Country", "=country"), ("Website", "website"), ("Contract Holder", "=contract_holder"),
    ("Account Manager", "=account_manager"), ("Brand", "=brand"), ("Sub-brand", "=sub_brand"),
    ("Solution Type", "=btv_type_name"), ("Number of Installed TVs", "number_of_tvs"),
    ("STB Model", "=type_btv_stb_model_name"), ("Remote Model", "=type_remote_name"), ("TV Models", "btv_tv_models"),
    ("Hibox Server", "=hibox_server"), ("PMS Type", "=pms_type"), ("Number of TV Channels", "number_of_channels"),
    ("TV Channel Provider", "channel_provider"), ("TV Channel Encryption Type", "channel_encryption"),
    ("System Notes", "btv_property_notes"), ("Brand Property Code", "=brand_property_code"),
    ("Previous Names", "previous_names"), ("Total Number of Rooms", "number_of_rooms"),
    ("TV Brand", "cast_tv_brands"), ("TV Models", "cast_tv_models"), ("Remote Type", "cast_remote_model"),
    ("Installed By", "installed_by"), ("Notes", "cast_notes"),
    ("Set-top Box Type", "cast_set_top_box"), ("Chromecast HDMI Port", "cast_hdmi_port"),
    ("Chromecast SSID", "cast_ssid"), ("Chromecast SSID Passphrase", "guestcast_wifi_password"),
    ("Google Home Username", "cast_account"), ("Google Home Password", "cast_account_password"),
    ("Google Home Recovery Phone / Email", "cast_account_recovery"),
    ("Casting Receiver App ID", "cast_app_id"), ("Casting Recieving App Name", "cast_app_name"),
    ("Chromecast Country Code", "cast_country_code"), ("Client Registration QR URL", "cast_url"),
    ("Type", "=tent_type_name"), ("Custom Design", "tent_is_custom_design"),
    ("Custom Design Replacement Cost", "replacement_tent_card_cost"),
    ("Custom Design Details", "replacement_tent_card_notes"), ("Toll Free Number", "=toll_free_number"),
    ("Time Zone", "time_zone"), ("CAS Property ID", "cas_property_id"), ("Nagios API User", "monitoring_user"),
    ("Nagios API Key", "monitoring_token"), ("Has Credit Card Transactions", "has_card_transactions"),
    ("Has PMS Transacations", "has_pms_transactions"), ("Using ViperNet Merchant Account", "uses_own_merchant_account"),
    ("Fusion Merchant Account ID", "merchant_account_id"), ("Network Infrastructure Type", "=type_wifi_system_name"),
    ("In-room Wired Ports", "has_wired_internet"), ("Nagios Property Name", "monitoring_name"),
    ("System Summary", "system_summary"), ("Device Locations", "device_locations"),
    ("Troubleshooting Notes", "troubleshooting_notes"), ("WAN IP Information", "ip_info"),
    ("ISP Information", "isp_info"), ("Curcuit Size", "circuit_size"), ("Convention Details", "convention_details"),
    ("Conference Tool URL", "conference_tool_url"), ("Conference Portal URL", "convention_portal_url"),
    ("Notes", "convention_notes"), ("Authentication Notes", "auth_notes"),
    ("Captive Portal URl", "portal_page_url"), ("Landing Page URL", "landing_page_url"),
    ("PMS Integration", "has_pms_integration"), ("Chatter -- Created Date", "created_date"),
    ("Chatter -- Last Updated Date", "last_updated_date"), ("Chatter -- Last Updated By", "last_updated_by_id"),
)


def labelled_properties(clients: DataFrame, details: DataFrame, type_code: DataFrame, addresses: DataFrame,
                        persons: DataFrame) -> DataFrame:
    """Live properties with the 82 labelled columns, in no order.

    A client without a row in ``details`` has nulls in the columns taken from there. A source column that neither
    table has raises an error.
    """
    rows = live_properties(lookup_labels(clients, type_code, CLIENT_LOOKUPS), type_code).join(details, "client_id", "left")
    rows = with_address(rows, addresses)
    rows = with_account_manager(rows, persons)
    computed = {
        "class": F.col("class"),
        "client_status_name": F.col("client_status_name"),
        "property_type": recode(F.col("type_property_name"), PROPERTY_TYPE_RECODES),
        "country": canonical_country_col(F.col("country"), COUNTRY_ALIASES),
        "contract_holder": contract_holder(),
        "toll_free_number": toll_free_number(),
        "brand": F.coalesce("type_hotel_brand_name", F.lit("")),
        "sub_brand": F.coalesce("type_hotel_sub_brand_name", F.lit("")),
        "hibox_server": F.coalesce("type_btv_hibox_server_name", F.lit("")),
        "pms_type": F.coalesce("type_btv_pms_name", F.lit("")),
        "brand_property_code": F.coalesce("custom_id", "import_id"),
    }
    return project_as(rows, [
        (label, computed.get(source[1:], F.col(source[1:])) if source.startswith("=") else F.col(source))
        for label, source in EXPORT_COLUMNS])


def _labelled(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    return labelled_properties(*[table(spark, root, name) for name in (
        f"crm_client{suffix}", f"crm_client_detail{suffix}", "type_code", "crm_address", "crm_person")])


def _validate_keys(spark: SparkSession, root: str, *more: tuple[str, str]) -> None:
    from ledgerline.plans.source_audits import SOURCE_KEYS, validate_source_keys

    validate_source_keys(spark, root, (*SOURCE_KEYS, *more))


def property_export(spark: SparkSession, root: str, validate: bool = True) -> DataFrame:
    """The full live-property export, ordered by status with its position, keys validated first."""
    if validate:
        _validate_keys(spark, root)
    out = with_positions(_labelled(spark, root), [match_key("Property Status").asc_nulls_first(), F.col("`CRM Client Id`").asc()],
                         "export_pos")
    return out.select("export_pos", *[F.col(f"`{c}`") for c in out.columns if c != "export_pos"])


def write_property_export(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the export as a headed CSV folder at ``path`` (a new path) for the properties load; return it read back.

    The rows lie in export order over the files by name: the export is sorted once, and its pinned partitions are written as they are.
    """
    from ledgerline.sources.feeds import read_written_feed, write_feed

    out = property_export(spark, root)
    text = out.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in out.columns])
    write_feed(text, path)
    return read_written_feed(spark, path, text.columns)


def compare_exports(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Properties whose exported values differ: ``client_id``, ``change`` ('added', 'removed' or 'changed') and ``row``, the current values."""
    def keyed(export: DataFrame, name: str) -> DataFrame:
        return export.select(F.col("`CRM Client Id`").alias("client_id"), F.struct(*[F.col(f"`{c}`") for c in export.columns]).alias(name))

    both = keyed(current, "row").join(keyed(previous, "before"), "client_id", "full_outer")
    change = F.when(F.col("before").isNull(), "added").when(F.col("row").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("row").eqNullSafe(F.col("before"))).select("client_id", change.alias("change"), "row")


def export_changes(spark: SparkSession, root: str, path: str | None = None, previous: str | None = None,
                   store: str | None = None) -> DataFrame:
    """What changed since the previous export. Added and changed rows are written as a headed CSV at ``path`` (a new path).

    The export is kept at ``store``, to be given as ``previous`` the next time; then only the parts that differ are read. Without
    ``previous`` the source tables' earlier state is exported first. Keys are validated first.
    """
    from ledgerline.sources.feeds import write_feed

    key, store = "CRM Client Id", store or new_output_path(spark, "property_export")
    _validate_keys(spark, root, *[("crm_client_prior", "client_id")] * (previous is None))
    store_export(_labelled(spark, root), store, key)
    if previous is None:
        previous = new_output_path(spark, "previous_property_export")
        store_export(_labelled(spark, root, "_prior"), previous, key)
    parts = changed_parts(spark, store, previous)
    found = new_output_path(spark, "export_changes")
    compare_exports(read_parts(spark, store, parts), read_parts(spark, previous, parts)).write.parquet(found)
    changes = spark.read.parquet(found)
    rows = changes.where("change <> 'removed'").select("row.*")
    write_feed(rows.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in rows.columns]),
               path or new_output_path(spark, "export_changes_csv"))
    return changes.select("client_id", "change")
