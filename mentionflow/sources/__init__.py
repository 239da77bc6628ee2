"""Inputs and stored outputs: tables, parsers with rejects, serving views and topics."""
