"""Election domain constants, spelled as they appear in the published sources."""

from decimal import Decimal

# The three district tiers (jenis_dapil).
NATIONAL = "DPR RI"
PROVINCIAL = "DPRD PROVINSI"
REGENCY = "DPRD KABUPATEN/KOTA"

# Candidate site route for each tier.
ROUTES = {
    NATIONAL: "dcs_dpr",
    PROVINCIAL: "dcs_dprprov",
    REGENCY: "dcs_dprdkabko",
}

# Request ID prefix for each tier; the district code is appended to it.
REQUEST_PREFIXES = {
    NATIONAL: "dcs_dpr/dcs_dpr?kode_dapil=",
    PROVINCIAL: "dcs_dprprov/dcs_dprprov?kode_dapil=",
    REGENCY: "dcs_dprd/dcs_dprdkabko?kode_dapil=",
}

# LIKE patterns that map a request ID to its tier, in order of precedence.
TIER_PATTERNS = {
    "%dprdkabko%": REGENCY,
    "%dcs_dprprov%": PROVINCIAL,
}

# The two recognised genders (jenis_kelamin), and the site's one variant spelling.
MALE = "LAKI-LAKI"
FEMALE = "PEREMPUAN"
GENDER_ALIASES = {"LAKI - LAKI": MALE}

# The "regency" or "city" marker: a regex for seat sheets, literal strings for candidate lists.
SHEET_AREA_MARKER = "KAB. |KOTA "
LIST_AREA_MARKERS = ("KOTA ", "KAB ")

# Regency seat sheet layout: the pagination footer and the district numbers that have columns.
SHEET_FOOTER = "Menampilkan 1 sampai 508 dari 508 entri"
SHEET_DISTRICTS = range(1, 10)

# Minimum share of women required on a party list.
WOMEN_SHARE = Decimal("0.3")
