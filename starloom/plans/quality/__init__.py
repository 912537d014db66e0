"""Quality checks and audits for silver and gold. They report issues and never drop or edit rows."""
