"""End-to-end loads composed from sources and operators."""
