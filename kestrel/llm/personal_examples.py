"""Labelled examples from which the personal data model learns, as ends of texts.

Each text ends with the span in question; what stands before it counts as context. The forms of ``PERSONAL``
are those that the exact patterns don't cover: phone numbers without a country code, addresses that are spelled
out or have non-ASCII letters, and cards of 14 or 15 digits. ``OTHER`` holds what looks alike but is no
personal data. All numbers and addresses are made up, from ranges kept for such use where there are any.
"""

PERSONAL = (
    # North American numbers
    "(555) 010-0123", "reach me on (212) 555-0147", "office (303)555-0101", "555-010-0188", "home 415-555-0132", "1-800-555-0199",
    "503.555.0174", "617 555 0110", "Phone: 312-555-0165", "call (646) 555 0190", "tel. 2025550143", "Mobile: 7025550116", "call me at 555-0123",
    # European numbers with a trunk prefix
    "020 7946 0958", "(020) 7946 0123", "0161 496 0345", "07700 900123", "mobile 07700 900 456", "Telefon: 030 23125 014", "(030) 23125678",
    "040 66969123", "0171 3920012", "Tel. 089/99998 123", "030/23125555", "01 99 00 12 34", "06 39 98 45 67", "Tel: 02.61.91.23.45",
    "fax 0221-4710123", "Tel: 0301234567", "phone 07700900789", "(0)20 7946 0777", "Handy 0172 9973185", "Fax: 044 668 18 00",
    # National numbers without a prefix, told by the word before them
    "Teléfono: 912 345 678", "tel 612 34 56 78", "phone: 5550 1234", "contact: 9123 4567", "WhatsApp 612345678", "call 12345678",
    # Addresses
    "jo (at) example dot com", "mail jo.doe [at] example [dot] org", "info(at)example(dot)net", "a.b at example dot co dot uk",
    "write to kim at example dot com", "jane_roe [at] example dot edu", "sales (at) example.com", "x.y[at]example.org",
    "jo@bücher.example", "müller@über.example", "иван@почта.рф", "maría@ñandú.example.",
    # Cards of 14 and 15 digits
    "3782 822463 10005", "card 378282246310005", "3714-496353-98431", "3056 930902 5904", "38520000023237",
)

OTHER = (
    # Dates and spans of time
    "2024-01-15", "on 2023-12-31", "15.01.2024", "01-02-2024", "31 12 1999", "1990-1995", "from 1914 - 1918", "2021.06.30", "2024-01-15 10",
    "03-04-2019", "07.11.2022", "call on 2024-03-01", "2024 01 15", "contact 01.02.2023", "1.2.2024", "09.10.2011 - 11.10.2011", "20240115",
    # Ids, serial numbers and amounts
    "order 123456789", "id 48210337", "No. 00012345", "ticket 9876543210", "ref 1234-5678-9012", "invoice 2024-000123", "20240115123456",
    "1234567890", "4000123412341235", "4111 1111 1111 1112", "item 7700900123", "100200300400500", "0000 0000 0000", "5012345678900",
    "978-3-16-148410-0", "ISBN 0-306-40615-2", "9783161484100", "1 000 000 000", "12 500 000", "1.234.567", "3.1415926535", "52.5200066",
    "10.0.19041.1234", "300.400.1.2", "1 2 3 4 5 6 7 8", "10 20 30 40 50", "0.000001234", "02 04 06 08", "1999 2000 2001 2002", "12-34-56-78",
    "1700000000", "1700000000123", "349876543210987",
    # Signs and words that only look like an address
    "@handle", "see @Override", "user@localhost", "a@b", "5 @ 3", "@media", "x@", "thanks @jo", "root@db1",
    "look at example dot com", "find us at example dot com", "available at example dot org", "more at example dot net", "visit us at shop dot example dot com",
)
