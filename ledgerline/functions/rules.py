"""Rule tables of the property export: classification lists, recodes and country aliases.

The values must equal the source export's so that clients land in the same
class and get the same target names. They are defaults: every operator that
uses them takes its own rules as an argument.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import match_key

# Client ids the export always classes as properties, whatever their type.
PROPERTY_OVERRIDE_IDS: tuple[str, ...] = (
    "E88EDCFA-A18E-49C4-BC4E-B309544C7E96",
    "368D90D2-0557-4200-81A5-2A73EDEA0914",
    "E5862E66-BA5E-4C8E-B555-CC6C0F2FA807",
    "5BD6D5FF-2370-43A7-AB50-EA9E686A40AC",
    "4761A1DE-B97C-433F-BDEA-E8F68B71B9D4",
    "1FB496F5-1240-4F1D-8EA3-F92D9974A366",
    "B3EAA4BE-3609-4638-81B6-13884741F0B0",
    "8763F9B0-3C45-42AF-BB86-1FDC978A737D",
    "2CA80799-E44D-4B9D-BFC1-466C254781A7",
    "7FBD96E8-8F3D-4AAE-9B6C-4D6E2A86FA3F",
    "85193048-BB1C-40D5-B8BA-8B27FFB5BA08",
    "99A1CEE9-0E85-44B3-BC3A-AE58BF59FA71",
    "3E8800B3-F3FC-4D1F-A1E7-CFE9E1C00F3C",
    "55238FB9-4D8A-46F5-A480-7C59E487BCB9",
    "62980B75-9D48-44A0-8DE8-1927D4CF9AC2",
    "3AEA60D1-EF8C-47B7-BD90-1DA60B20ED49",
    "FE51D46C-F391-4683-B745-087C62D2BE49",
    "578B3883-D9D2-4A49-86B3-17AD644EA395",
)

# Client ids the export leaves out entirely.
EXCLUDED_CLIENT_IDS: tuple[str, ...] = (
    "84D50DDA-A529-40EB-8018-9A0601079669",
    "169E03C1-5A0B-43D2-8525-DB8F23EBFD98",
    "BEE04CF6-1133-445C-AF4E-7F78D74EE0AF",
    "99D4E45A-AA92-40D7-848C-7BC033FB5C64",
)

# Property type names that make a client a company (22 names).
COMPANY_TYPES: tuple[str, ...] = (
    "Advertising Co", "Agent", "Airline", "Brand", "Building Owner", "Church", "Condo Association",
    "Construction/Building", "Consultant", "Developer", "Equipment sales", "Fitness Company",
    "Government", "HSIA Provider", "Internet Reseller", "Managing Company", "MDU", "Other",
    "Rental company", "Reseller", "Retail", "Unsure",
)

# Property type names that make a client a property (47 names).
PROPERTY_TYPES: tuple[str, ...] = (
    "Airport", "Apartment", "Areana / Stadium", "Bed & Breakfast", "Casino/ Hotel", "College / University",
    "Commercial Office Building", "Condo/Hotel", "Condominium", "Conference", "Convention Ctr",
    "Country Club", "Hospital", "Hotel", "Hotel/Casino", "Hotel/Resort", "Inn", "Laundromat",
    "Mall/Outlet Mall", "Marina", "Military Housing", "Motel", "Multi-Dwelling Unit", "Multi-Family",
    "Museum", "Office Park", "Owners home", "Parks/Fairgrounds", "Racetrack", "Resort",
    "Resort/ Amusement Park", "Resort/Hotel", "Resort/Spa", "Restaurant/Bar", "Retirement Community",
    "RV Park", "School", "Senior Living", "Ship/Hotel", "Student Housing", "Timeshare",
    "TimeShare/Hotel", "Training Facility", "Vacation Rental", "Warehouse", "Wellness Retreat", "Housing",
)

# The property type that marks a client as an individual (a contact, not a site or company).
INDIVIDUAL_TYPE = "Individual"

# Old property type names and the target type each becomes, in branch order (first match wins).
# 'NULL' is the literal text the export writes for types it drops.
PROPERTY_TYPE_RECODES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("Advertising Co", "Unsure", "Other", "Equipment Sales"), "NULL"),
    (("Areana / Stadium",), "Arena / Stadium"),
    (("Resort/ Amusement Park",), "Amusement Park"),
    (("Casino/ Hotel", "Hotel/Casino"), "Casino"),
    (("School", "College / University"), "College, University, School"),
    (("Condo/Hotel",), "Condominium"),
    (("Conference", "Convention Ctr"), "Conference Center"),
    (("Owners home",), "Home"),
    (("Mall/Outlet Mall",), "Mall / Outlet Mall"),
    (("Hotel/Resort", "Resort/Hotel"), "Hotel"),
    (("Multi-Family", "Housing"), "MDU"),
    (("Commercial Office Building",), "Office Building"),
    (("Parks/Fairgrounds",), "Park"),
    (("Restaurant/Bar",), "Restaurant"),
    (("RV Park",), "RV Park / Mobile Home Park"),
    (("Ship/Hotel",), "Ship"),
    (("Resort/Spa",), "Spa"),
    (("TimeShare/Hotel",), "TimeShare / Hotel"),
)

# Raw country spellings and the target's country name for each, in branch order.
COUNTRY_ALIASES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("USA", "US"), "United States"),
    (("ABW",), "Aruba"),
    (("ANTIGUA",), "Antigua and Barbuda"),
    (("Brazil ",), "Brazil"),
    (("BRITISH VIRGIN ISLANDS",), "Virgin Islands (British)"),
    (("Dominican",), "Dominican Republic"),
    (("MEX",), "Mexico"),
    (("NLD",), "Netherlands"),
    (("Russia",), "Russian Federation"),
    (("Sierra",), "Sierra Leone"),
    (("Trinidad",), "Trinidad and Tobago"),
    (("UAE",), "United Arab Emirates"),
    (("UNITED STATES VIRGIN ISLANDS",), "Virgin Islands (USA)"),
)


def _key(text: str) -> str:
    """Python twin of ``match_key``: trailing spaces dropped, lower-cased."""
    return text.rstrip(" ").lower()


def branch_map(branches: Sequence[tuple[Iterable[str], str]]) -> dict[str, str]:
    """Flatten ordered branches into match key -> target, keeping the first branch for a repeated name."""
    out: dict[str, str] = {}
    for names, target in branches:
        for name in names:
            out.setdefault(_key(name), target)
    return out


def key_set(names: Iterable[str]) -> list[str]:
    return sorted({_key(n) for n in names})


def recode(c: Column, branches: Sequence[tuple[Iterable[str], str]]) -> Column:
    """Map a value through ordered branches compared on ``match_key``; unmapped values and null pass through.

    The branches become one literal map, looked up once per row; recoding does not chain.
    """
    mapping = branch_map(branches)
    if not mapping:
        return c
    lit_map = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lit_map, match_key(c)), c)


def recode_property_type(c: Column, branches=PROPERTY_TYPE_RECODES) -> Column:
    return recode(c, branches)


def canonical_country(c: Column, aliases=COUNTRY_ALIASES) -> Column:
    return recode(c, aliases)


def in_names(c: Column, names: Iterable[str]) -> Column:
    """``c`` is one of ``names``, comparing on ``match_key``."""
    return match_key(c).isin(key_set(names))


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition is true; a null condition is not true."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
