"""Hand-annotated texts, with braces around the PII that pattern matching misses.

All names, addresses and numbers are synthetic. Some names have no contextual cue.
"""

import re

import pyarrow as pa

ANNOTATED_LETTERS = [
    "Dear Ms. {Okonkwo-Hale},\n\nyour parcel left our Leeds depot on Monday.\n\nKind regards,\n{Tobias Wren}",
    "Hi {Priya}, could you ask Prof. {L. M. Varga} for the slides? {Varga} has the only copy. Thanks, {Tom}",
    "MINUTES OF THE BOARD\nDr {Ingrid van Halst} took the chair. {HALST}: We begin with the budget for 2025.",
    "The court heard Mrs. {D'Angelo} first. {D'Angelo}'s lawyer, {Peter Lindqvist}, objected twice.",
    "Mr. {Green} painted the fence, and the green paint was still wet when {Green} came home.",
    "Name: {Oluwaseun Adeyemi}\nPhone: {0113 4960123}\nOrder: 88213\nDelivery: Express",
    "Write to marta.kowal@post.example or call {212-555-0142}. {Marta} answers within a day.",
    "My card 4012 8888 8888 1881 was charged twice. The receipt shows only {1881} and the date, 2024-05-02.",
    "Dear Valued Customer, our Summer Sale starts on Friday. Contact Support for details.",
    "Hello World is the first program in most books. It ran in 12 ms on an old ThinkPad.",
    "Dear all, the Berlin office is closed on Monday. Best regards,\nThe Facilities Team",
    "Sehr geehrte Frau {Brückner}, wir haben Herrn {Jürgen Maaß} informiert. Freundliche Grüße\n{Katrin Voss}",
    "Bonjour {Élodie}, Monsieur {Lefèvre} arrive à Lyon demain. Merci de prévenir {LEFÈVRE} avant midi.",
    "La señora {Inés Ortega Ruiz} firmó el contrato en Sevilla. Según {Ortega}, todo está en orden.",
    "talked to mr {haddad} today, he says the boiler is fine. will ring {haddad} again next week",
    "My name is {Callum MacReady} and I teach in Glasgow. Pupils call me Mr {MacReady}.",
    "Mr. and Mrs. {Thistlewood} of Harbour Road thanked Doctor {Nguyen} for the visit.",
    "Our office line is +44 20 7946 0958; from London just dial {7946-0958}. Rooms 101 to 140 are free.",
    "The login from 198.51.100.23 failed, so {host-198-51-100-23} was blocked for 3600 seconds.",
    "{Amara Diallo} won the race in 52.31 seconds, ahead of {Sofia Petrov}.",
    "I miss Paris in spring. The doctor said to rest, and my dear old aunt agreed.",
    "Author: {R. K. Sandhu}\nTitle: Notes On River Ecology\nPublished by Meadow Press, 2019.",
    "Ticket 55120: the user cannot print. Assigned to Dr. {Yusuf Al-Karim}. {Al-Karim} closed it at 14:05.",
    "Fax {(415) 555-0199} or write to PO Box 4410. Sincerely,\n{Helen J. Marsh}\nHead of Claims",
]


def precision_and_recall(detector) -> tuple[float, float]:
    """Return token-level precision and recall for the spans that the model adds to the pattern matches."""
    texts = [re.sub("[{}]", "", annotated) for annotated in ANNOTATED_LETTERS]
    true_positives = 0
    predicted_positives = 0
    actual_positives = 0
    for annotated, text, spans in zip(
        ANNOTATED_LETTERS, texts, detector.spans(pa.array(texts))
    ):
        for token, annotated_token in zip(
            re.finditer(r"\w+", text), re.finditer(r"\w+", annotated), strict=True
        ):
            is_pii = annotated.count("{", 0, annotated_token.start()) > annotated.count(
                "}", 0, annotated_token.start()
            )
            is_detected = any(
                span.start <= token.start() < span.end
                for span in spans
                if not span.base
            )
            true_positives = true_positives + (is_pii and is_detected)
            predicted_positives = predicted_positives + is_detected
            actual_positives = actual_positives + is_pii
    return true_positives / predicted_positives, true_positives / actual_positives
