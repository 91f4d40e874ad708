"""Structured Streaming jobs: change apply for credit invoices, the van-load
fact maintained from arriving files, and the channel-code change stream."""
