"""File exchange with a partner: each exported file is announced and acknowledged with a JSON manifest."""
