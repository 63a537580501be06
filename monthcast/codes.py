"""Code values used by the sales systems, and the grouping keys for results."""

# Fact indicators: sales, net sales and gross additions.
SALES = "VL"
NET_SALES = "VLL"
GROSS = "GROSS"

# Indicator details: the two customer acquisition types, and migration within the existing base.
ACQUISITION_DETAILS = ("NOVOS CLIENTES", "MIG AQUISICAO")
BASE_MIGRATION = "MIG BASE"

# Channel management types, and the national channels that have their own management group.
NATIONAL_MANAGEMENT = "GESTAO NACIONAL"
REGIONAL_MANAGEMENT = "GESTAO REGIONAL"
TELESALES_CHANNELS = ("TLV RECEPTIVO", "TLV ATIVO", "TLV PP")
TELESALES_GROUP = "TLV"
WEB_CHANNEL = "WEB"
WEB_GROUP = "WEB"

# Movement types and markets included in the gross statement report.
INSTALLATION = "INSTALACAO"
MIGRATION = "MIGRACAO"
STATEMENT_MARKETS = ("EMPRESARIAL", "VAREJO")

# Key columns for the two forecast granularities.
SEGMENT = ("product", "unit", "mgmt_group")
MUNICIPAL_SERIES = ("municipality", "product")
