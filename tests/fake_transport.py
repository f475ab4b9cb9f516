"""An in-process stand-in for the market data service, made up for the tests."""

# A made-up token, used only to check that it never reaches stored text.
FAKE_TOKEN = "tok-test-0000"


class FakeTransport:
    """Answers by area code: AA succeeds, BB gets 503, CC raises, DD times out, EE is empty."""

    def __call__(self, params):
        area = params["country"]
        if area == "AA":
            return 200, f"<Doc><TimeSeries/><!-- {params['dataset']} {params['period_start']} --></Doc>", None
        if area == "BB":
            return 503, "maintenance", f"503 Server Error for url: https://x.example/api?securityToken={FAKE_TOKEN}&documentType=A44"
        if area == "CC":
            raise ConnectionError(f"refused https://x.example/api?securityToken={FAKE_TOKEN}")
        if area == "DD":
            return None, None, "Read timed out. (read timeout=30)"
        return 200, "", None
