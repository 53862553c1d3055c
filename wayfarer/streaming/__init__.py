"""The pickup message stream: source, decoding, zone scoring, keyed sink and running demand.

Every transform works on a batch DataFrame and on a streaming one alike, so the same
code serves a replay of a stored topic and the live subscription.
"""
