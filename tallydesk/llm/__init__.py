"""Text preprocessing for language model training: extract, filter, deduplicate, mix, format, pack and store.

Each module implements one DataFrame operator, and `jobs` applies them to the tables in a data directory. The rest
of the library doesn't depend on this package.
"""

from tallydesk.session import ship_module_to_executors

ship_module_to_executors(__name__)
