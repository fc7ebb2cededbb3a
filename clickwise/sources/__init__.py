"""Readers that turn raw inputs (message logs, JSON feeds, text lines) into typed rows.

Each decoder keeps every input row and adds ``reject_reason``: null for a row that is
accepted, otherwise why it was set aside.  ``split_accepted`` and the sinks in
``clickwise.sources.quarantine`` turn that into the accepted rows and a quarantine.
"""
