"""Literal values written by the bank's source systems. Matching is exact, including case and whitespace."""

# Transaction status (success) and directions (inflow, outflow).
SUCCESS = "успех"
INFLOW = "приток"
OUTFLOW = "отток"

# Service event types counted by the usage marts.
SESSION_START = "session_start"
PURCHASE = "purchase"
CANCEL = "cancel"

# UX event types counted separately by the friction mart.
RAGE_CLICK = "rage_click"
IDLE = "idle"
UI_ERROR = "ui_error"
EXIT_WITHOUT_ACTION = "exit_without_action"

# Sentinel ID meaning "no funnel", "no service" or "no counterparty".
NIL_UUID = "00000000-0000-0000-0000-000000000000"
